-- Each day's mentions against the seven calendar days before.
-- uses: daily_counts
SELECT
    today.ticker, today.post_date, today.mention_count,
    sum(if(earlier.post_date >= today.post_date - 7, earlier.mention_count, 0))::BIGINT AS prior_mentions,
    prior_mentions / 7 AS baseline,
    today.mention_count / nullif(baseline, 0) AS anomaly_score,
    (today.post_date - max(earlier.post_date) - 1)::INT AS quiet_days
FROM daily_counts AS today
LEFT JOIN daily_counts AS earlier ON earlier.ticker = today.ticker AND earlier.post_date < today.post_date
GROUP BY today.ticker, today.post_date, today.mention_count
