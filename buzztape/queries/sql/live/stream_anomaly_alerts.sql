-- Live mention days at twice their baseline or more.
-- uses: live_mentions
SELECT *, mean(mention_count) OVER recent AS avg_mentions_7d, mention_count / avg_mentions_7d AS mention_ratio
FROM (SELECT ticker, post_date, count(*) AS mention_count FROM live_mentions GROUP BY ALL)
WINDOW recent AS (PARTITION BY ticker ORDER BY post_date ROWS 6 PRECEDING)
QUALIFY mention_count * count(*) OVER recent >= 2 * sum(mention_count) OVER recent
