-- The daily mention table once all loads have arrived.
-- uses: ticker_mentions
SELECT * EXCLUDE (post_month, post_year, mentions_per_hour) FROM ticker_mentions
