-- The bare totals per ticker and day.
-- uses: ticker_mentions
SELECT * EXCLUDE (post_month, post_year, mentions_per_hour) FROM ticker_mentions
