-- Unusual attention that a large move followed.
-- uses: anomaly_detection
SELECT ticker, post_date, mention_count / avg_mentions_7d AS mention_ratio, return_3d_pct, anomaly_was_predictive
FROM anomaly_detection
