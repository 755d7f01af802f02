-- Whether a stored list differs from the empty one.
SELECT post_id, tickers_mentioned, tickers_mentioned IS DISTINCT FROM '[]' AS has_ticker FROM raw_posts
