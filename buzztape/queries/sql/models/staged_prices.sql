-- Valid bars with their same-day measures. The small addend rounds exact halves away from zero.
SELECT
    *,
    close - open AS daily_change,
    sign(daily_change / open) * floor(abs(daily_change / nullif(open, 0)) * 1e6 + 0.5 + 1e-9) / 1e4 + 0.0
        AS daily_return_pct,
    high - low AS daily_range,
    volume AS raw_volume,
    price_date AS trade_date,
    date_trunc('month', price_date)::DATE AS trade_month,
    year(price_date)::INT AS trade_year
FROM (
    SELECT * REPLACE (
        if(isfinite(open), open, NULL) AS open,
        if(isfinite(high), high, NULL) AS high,
        if(isfinite(low), low, NULL) AS low,
        if(isfinite(close), close, NULL) AS close,
        if(isfinite(adj_close), adj_close, NULL) AS adj_close
    )
    FROM raw_prices
)
WHERE close > 0 AND ticker IS NOT NULL AND price_date IS NOT NULL
