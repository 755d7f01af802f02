-- The closes 1, 3, 5 and 10 bars after each bar.
-- uses: numbered_movements
SELECT
    ticker, price_date, close, later[1] AS close_1d_later, later[2] AS close_3d_later,
    later[3] AS close_5d_later, later[4] AS close_10d_later
FROM numbered_movements
