-- The exact ratios to the baseline and their level.
-- uses: anomaly_detection
SELECT
    ticker, post_date, mention_count / avg_mentions_7d AS mention_ratio,
    volume / nullif(avg_volume_7d, 0) AS volume_ratio, anomaly_level
FROM anomaly_detection
