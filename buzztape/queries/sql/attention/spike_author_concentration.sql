-- The authors behind each spike.
-- uses: mention_events
SELECT
    ticker, post_date, count(*) AS mention_count, count(*) - count(known_author) AS unknown_mentions,
    count(DISTINCT known_author) AS authors, first(known_author ORDER BY own DESC, known_author) AS top_author,
    max(own) AS top_author_mentions, 100 * max(own) / count(*) AS top_author_pct, authors >= 10 AS is_broad
FROM (SELECT *, count(known_author) OVER (PARTITION BY ticker, post_date, known_author) AS own FROM mention_events)
GROUP BY ticker, post_date
HAVING count(*) >= 10
