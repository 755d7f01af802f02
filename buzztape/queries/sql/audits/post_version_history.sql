-- Each post's versions and when they stood.
WITH loads AS (
    SELECT DISTINCT ON (post_id, ingested_at)
        post_id, ingested_at, struct_pack(title, author, score, num_comments, tickers_mentioned) AS content
    FROM raw_posts
    WHERE post_id IS NOT NULL AND title IS NOT NULL
    ORDER BY
        post_id, ingested_at, score DESC, num_comments DESC, title DESC, created_utc DESC,
        tickers_mentioned DESC, author DESC
),
versions AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY post_id ORDER BY ingested_at)
)
SELECT
    post_id, (row_number() OVER history)::INT AS version_no, content.*, ingested_at AS valid_from,
    lead(ingested_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY post_id ORDER BY ingested_at)
