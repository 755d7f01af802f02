-- The exact ratios to the baseline and their scores.
-- uses: anomaly_detection
SELECT
    ticker, post_date, mention_count / avg_mentions_7d AS mention_ratio,
    volume / nullif(avg_volume_7d, 0) AS volume_ratio, mention_anomaly_score, volume_anomaly_score
FROM anomaly_detection
