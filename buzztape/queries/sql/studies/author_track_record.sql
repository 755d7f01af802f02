-- How often a large move followed each author's calls.
-- uses: mention_events latest_prices
SELECT
    known_author, count(*) AS calls, count(return_3d_pct) AS judged_calls, count(DISTINCT ticker) AS tickers,
    count(*) FILTER (abs(return_3d_pct) >= 5) AS predictive_calls,
    100 * predictive_calls / nullif(judged_calls, 0) AS accuracy_pct, mean(return_3d_pct) AS avg_return_3d_pct
FROM (SELECT DISTINCT known_author, ticker, post_date AS price_date FROM mention_events)
LEFT JOIN latest_prices USING (ticker, price_date)
WHERE known_author IS NOT NULL
GROUP BY known_author
