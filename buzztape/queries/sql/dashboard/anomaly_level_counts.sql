-- Ticker-days at each anomaly level.
-- uses: anomaly_detection
SELECT
    anomaly_level, count(*) AS ticker_days, count(DISTINCT ticker) AS tickers,
    count(*) FILTER (anomaly_was_predictive) AS predictive_days,
    100 * predictive_days / ticker_days AS predictive_pct
FROM anomaly_detection
GROUP BY anomaly_level
