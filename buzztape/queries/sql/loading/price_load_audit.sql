-- Loaded and rejected bars per watchlist ticker.
-- uses: parsed_feed
SELECT
    ticker,
    count(*) FILTER (accepted) AS rows_loaded,
    count(*) FILTER (NOT accepted) AS rows_rejected,
    count(DISTINCT price_date) FILTER (accepted) AS days_loaded,
    min(price_date) FILTER (accepted) AS first_date,
    max(price_date) FILTER (accepted) AS last_date,
    CASE WHEN rows_rejected > 0 THEN 'error' WHEN rows_loaded = 0 THEN 'no_data' ELSE 'loaded' END AS status,
    (SELECT count(*) FROM parsed_feed WHERE accepted) AS total_rows
FROM watchlist LEFT JOIN parsed_feed USING (ticker)
GROUP BY ticker
