-- Forward returns once all loads have arrived.
-- uses: latest_prices
SELECT
    ticker, price_date, close, return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct,
    return_1d_pct + return_3d_pct + return_5d_pct + return_10d_pct IS NOT NULL AS is_complete
FROM latest_prices
