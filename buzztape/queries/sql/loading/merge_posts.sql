-- The staged posts merged with the export.
-- uses: staged_posts load_posts
WITH delivered AS (
    SELECT DISTINCT ON (post_id)
        post_id, struct_pack(title, author, score, num_comments, created_utc) AS content, tickers_mentioned
    FROM load_posts
    ORDER BY post_id, score DESC, num_comments DESC, title DESC, created_utc DESC, author DESC
),
stored AS (
    SELECT post_id, struct_pack(title, author, score, num_comments, created_utc) AS content, tickers_mentioned
    FROM staged_posts
),
decided AS (
    SELECT
        post_id,
        CASE
            WHEN stored.post_id IS NULL THEN 'inserted'
            WHEN delivered.post_id IS NULL THEN 'kept'
            WHEN stored.content IS NOT DISTINCT FROM delivered.content THEN 'unchanged'
            ELSE 'updated'
        END AS merge_action,
        if(merge_action IN ('kept', 'unchanged'), stored, delivered) AS winner
    FROM stored FULL JOIN delivered USING (post_id)
)
SELECT post_id, unnest(winner.content), winner.tickers_mentioned, merge_action FROM decided
