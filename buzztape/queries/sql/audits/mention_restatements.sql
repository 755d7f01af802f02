-- Daily counts as first known against their final values. Each day replays the loads known by its cutoff.
-- uses: daily_counts
WITH loads AS (
    SELECT *, (created_utc AT TIME ZONE 'UTC')::DATE AS post_date
    FROM raw_posts
    WHERE post_id IS NOT NULL AND title IS NOT NULL
),
standing_then AS (
    SELECT DISTINCT ON (post_id, day) post_id, day, post_date, try_cast(tickers_mentioned AS JSON) AS listed
    FROM (SELECT DISTINCT post_id, post_date AS day FROM loads) JOIN loads USING (post_id)
    WHERE ingested_at AT TIME ZONE 'UTC' < day + 2
    ORDER BY
        post_id, day, ingested_at DESC, score DESC, num_comments DESC, title DESC, created_utc DESC,
        tickers_mentioned DESC
),
first_counts AS (
    SELECT ticker, post_date, count(*) AS known
    FROM (
        SELECT unnest(list_distinct(from_json(listed, '["VARCHAR"]'))) AS ticker, post_date
        FROM standing_then
        WHERE post_date = day AND json_type(listed) = 'ARRAY'
    )
    GROUP BY ALL
)
SELECT
    ticker, post_date, coalesce(known, 0) AS first_count, coalesce(mention_count, 0) AS final_count,
    CASE
        WHEN final_count >= 10 AND first_count < 10 THEN 'gained'
        WHEN first_count >= 10 AND final_count < 10 THEN 'lost'
        ELSE 'none'
    END AS spike_change
FROM first_counts FULL JOIN daily_counts USING (ticker, post_date)
WHERE known IS DISTINCT FROM mention_count
