-- The horizon with the largest move after each mention day.
-- uses: lag_analysis
SELECT ticker, post_date, return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct, strongest_return_horizon
FROM lag_analysis
