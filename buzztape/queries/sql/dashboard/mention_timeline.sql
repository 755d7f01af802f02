-- The daily mentions of the watchlist.
-- uses: ticker_mentions
SELECT
    ticker, post_date, mention_count, total_score, total_comments, mention_count >= 10 AS is_mention_spike,
    (sum(mention_count) OVER (PARTITION BY ticker ORDER BY post_date))::BIGINT AS running_mentions
FROM ticker_mentions JOIN watchlist USING (ticker)
WHERE post_date IS NOT NULL
