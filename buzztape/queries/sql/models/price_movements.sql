-- Forward returns and move flags of every staged bar.
-- uses: numbered_movements
SELECT
    ticker, price_date, trade_date, trade_month, trade_year, open, close, volume, daily_return_pct, daily_range,
    return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct, is_big_move, is_huge_move
FROM numbered_movements
