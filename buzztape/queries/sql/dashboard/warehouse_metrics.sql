-- Headline counts of every layer.
-- uses: lag_analysis anomaly_detection
SELECT 'posts_loaded' AS metric, count(*) AS metric_value FROM raw_posts
UNION ALL SELECT 'invalid_posts', count(*) FROM raw_posts WHERE post_id IS NULL OR title IS NULL
UNION ALL SELECT 'duplicates_removed', count(post_id || title) - (SELECT count(*) FROM staged_posts) FROM raw_posts
UNION ALL SELECT 'total_mentions', coalesce(sum(mention_count), 0)::BIGINT FROM ticker_mentions
UNION ALL SELECT 'price_rows', count(*) FROM raw_prices
UNION ALL SELECT 'tickers_tracked', count(DISTINCT ticker) FROM staged_prices
UNION ALL SELECT 'mention_spikes', count(*) FROM lag_analysis WHERE is_mention_spike
UNION ALL SELECT 'high_anomaly_days', count(*) FROM anomaly_detection WHERE anomaly_level = 'HIGH_ANOMALY'
