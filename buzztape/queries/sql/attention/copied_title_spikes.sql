-- The distinct and the copied titles of each spike.
-- uses: mention_events
WITH worded AS (
    SELECT ticker, events.post_date, [lower(word) FOR word IN regexp_extract_all(title, '[\pL\pN]+')] AS words
    FROM mention_events AS events JOIN staged_posts USING (post_id)
)
SELECT
    ticker, post_date, count(*) AS mention_count, count(DISTINCT words) AS titles, max(copies) AS most_copies,
    100 - 100 * titles / mention_count AS copied_pct, titles >= 10 AS is_original
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, post_date, words) AS copies FROM worded)
GROUP BY ticker, post_date
HAVING count(*) >= 10
