-- Mention events per ticker and day.
-- uses: mention_events
SELECT ticker, post_date, count(*) AS mention_count, sum(score)::BIGINT AS total_score
FROM mention_events
GROUP BY ALL
