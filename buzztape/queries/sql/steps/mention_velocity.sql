-- Mentions per hour of each ticker-day.
-- uses: ticker_mentions
SELECT ticker, post_date, mention_count, mentions_per_hour FROM ticker_mentions
