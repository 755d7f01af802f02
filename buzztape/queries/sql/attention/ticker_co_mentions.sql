-- Tickers that share posts.
-- uses: mention_events
WITH counted AS (SELECT post_id, ticker, count(*) OVER (PARTITION BY ticker) AS posts FROM mention_events)
SELECT
    a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS posts_together, a.posts AS posts_a, b.posts AS posts_b,
    count(*) / (a.posts + b.posts - count(*)) AS jaccard
FROM counted AS a JOIN counted AS b ON a.post_id = b.post_id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.posts, b.posts
