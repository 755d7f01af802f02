-- Each mention day next to its rolling means.
-- uses: anomaly_detection
SELECT ticker, post_date, mention_count, total_score, volume, avg_mentions_7d, avg_score_7d, avg_volume_7d
FROM anomaly_detection
