-- The latest valid version of every post.
SELECT
    * EXCLUDE (raw_json),
    nullif(nullif(author, '[deleted]'), 'AutoModerator') AS clean_author,
    (created_utc AT TIME ZONE 'UTC')::DATE AS post_date,
    date_trunc('month', post_date)::DATE AS post_month,
    year(post_date)::INT AS post_year,
    tickers_mentioned IS DISTINCT FROM '[]' AS has_ticker,
    length(title)::INT AS title_length,
    (score >= 1000) IS TRUE AS is_high_engagement
FROM (
    SELECT DISTINCT ON (post_id) *
    FROM raw_posts
    WHERE post_id IS NOT NULL AND title IS NOT NULL
    ORDER BY
        post_id, ingested_at DESC, score DESC, num_comments DESC, title DESC, created_utc DESC,
        tickers_mentioned DESC, author DESC, subreddit DESC, body DESC
)
