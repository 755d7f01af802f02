-- Counts of the export's cashtags.
-- uses: parsed_export
SELECT
    count(*) AS rows_read,
    coalesce(sum(len(tickers)), 0)::BIGINT AS total_mentions,
    count(*) FILTER (len(tickers) > 0) AS posts_with_ticker,
    (SELECT count(*) FROM (SELECT DISTINCT unnest(tickers) FROM parsed_export)) AS distinct_tickers
FROM parsed_export
