-- Each bar's later closes and the returns to them.
-- uses: numbered_movements
SELECT
    ticker, price_date, close, later[1] AS close_1d_later, later[2] AS close_3d_later,
    later[3] AS close_5d_later, later[4] AS close_10d_later,
    return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct
FROM numbered_movements
