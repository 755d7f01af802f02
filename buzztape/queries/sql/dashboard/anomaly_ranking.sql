-- The ten tickers with the highest anomaly scores.
-- uses: anomaly_detection
SELECT (row_number() OVER (ORDER BY peak_anomaly_score DESC, ticker))::INT AS place, *
FROM (
    SELECT
        ticker, max(mention_anomaly_score) AS peak_anomaly_score,
        mean(mention_anomaly_score) AS avg_anomaly_score, count(*) AS mention_days
    FROM anomaly_detection
    GROUP BY ticker
)
QUALIFY place <= 10
