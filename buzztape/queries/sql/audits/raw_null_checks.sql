-- Null counts in the raw tables.
SELECT *, null_rows = 0 AS passed
FROM (
    SELECT
        'raw_posts' AS table_name,
        unnest(['post_id', 'title', 'subreddit']) AS column_name,
        count(*) AS total_rows,
        count(*) - unnest([count(post_id), count(title), count(subreddit)]) AS null_rows
    FROM raw_posts
    UNION ALL
    SELECT
        'raw_prices', unnest(['ticker', 'price_date', 'close']), count(*),
        count(*) - unnest([count(ticker), count(price_date), count(close)])
    FROM raw_prices
)
