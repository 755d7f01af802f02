-- One row per live post and ticker.
-- uses: stream_feed_ingest
SELECT
    *,
    unnest(from_json(tickers_mentioned, '["VARCHAR"]')) AS ticker,
    (created_utc AT TIME ZONE 'UTC')::DATE AS post_date
FROM stream_feed_ingest
