-- Ticker-days against the spike cutoff.
-- uses: ticker_mentions
SELECT ticker, post_date, mention_count, mention_count >= 10 AS is_mention_spike FROM ticker_mentions
