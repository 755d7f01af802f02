-- Forum names outside the accepted set.
SELECT subreddit, count(*) AS row_count, count(DISTINCT post_id) AS post_count
FROM raw_posts
WHERE subreddit NOT IN ('wallstreetbets', 'investing', 'stocks', 'options')
GROUP BY subreddit
