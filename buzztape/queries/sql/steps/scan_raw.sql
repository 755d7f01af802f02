-- The rows and days of every load in both raw tables.
SELECT table_name, ingested_at, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'raw_posts' AS table_name, ingested_at, (created_utc AT TIME ZONE 'UTC')::DATE AS day FROM raw_posts
    UNION ALL
    SELECT 'raw_prices', ingested_at, price_date FROM raw_prices
)
GROUP BY ALL
