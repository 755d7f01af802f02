-- The results of buying every signal.
-- uses: signal_trades
SELECT
    strategy, horizon_days, year(post_date)::INT AS trade_year, count(*) AS trades,
    count(*) FILTER (gain > 0) AS winners, count(*) FILTER (gain < 0) AS losers,
    mean(gain) AS avg_return_pct, median(gain) AS median_return_pct,
    max(gain) AS best_return_pct, min(gain) AS worst_return_pct
FROM signal_trades
GROUP BY ALL
