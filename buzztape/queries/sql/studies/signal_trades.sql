-- The trades of both strategies.
-- uses: horizon_returns
SELECT 'every_spike' AS strategy, * FROM horizon_returns WHERE is_mention_spike
UNION ALL
SELECT 'high_anomaly', * FROM horizon_returns WHERE anomaly_level = 'HIGH_ANOMALY'
