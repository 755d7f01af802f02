-- The winning load of each post.
-- uses: staged_posts
SELECT post_id, ingested_at, score, num_comments, title, created_utc, tickers_mentioned, author, subreddit, body
FROM staged_posts
