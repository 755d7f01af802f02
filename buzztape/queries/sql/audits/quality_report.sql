-- The eight checks on the staging models.
-- uses: staged_posts staged_prices
SELECT *, failures = 0 AS passed
FROM (
    SELECT
        'staged_posts' AS model,
        unnest(['post_id', 'title', 'subreddit', 'post_id', 'subreddit']) AS column_name,
        unnest(['not_null', 'not_null', 'not_null', 'unique', 'accepted_values']) AS check_name,
        unnest([
            count(*) - count(post_id),
            count(*) - count(title),
            count(*) - count(subreddit),
            (SELECT count(post_id) FROM (SELECT post_id FROM staged_posts GROUP BY ALL HAVING count(*) > 1)),
            count(DISTINCT subreddit) FILTER (subreddit NOT IN ('wallstreetbets', 'investing', 'stocks', 'options'))
        ]) AS failures
    FROM staged_posts
    UNION ALL
    SELECT
        'staged_prices', unnest(['ticker', 'price_date', 'close']), 'not_null',
        unnest([count(*) - count(ticker), count(*) - count(price_date), count(*) - count(close)])
    FROM staged_prices
)
