-- Post ids stored more than once.
SELECT
    post_id, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_posts
WHERE post_id IS NOT NULL
GROUP BY post_id
HAVING count(*) > 1
