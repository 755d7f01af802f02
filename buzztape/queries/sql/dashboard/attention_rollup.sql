-- The lag analysis summed at six grains.
-- uses: lag_analysis
SELECT
    CASE grouping(ticker, post_year, post_month)
        WHEN 0 THEN 'ticker_month' WHEN 1 THEN 'ticker_year' WHEN 3 THEN 'ticker'
        WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all'
    END AS grain,
    ticker, post_year, post_month,
    count(*) AS ticker_days,
    count(DISTINCT ticker) AS tickers,
    sum(mention_count)::BIGINT AS mentions,
    count(*) FILTER (is_mention_spike) AS spikes,
    count(*) FILTER (spike_prediction_result = 'PREDICTIVE') AS predictive_spikes,
    count(*) FILTER (divergence_signal <> 'NORMAL') AS divergences,
    mean(return_3d_pct) AS avg_return_3d_pct
FROM lag_analysis
WHERE ticker IS NOT NULL AND post_date IS NOT NULL
GROUP BY ROLLUP (ticker), ROLLUP (post_year, post_month)
HAVING count(*) > 0
