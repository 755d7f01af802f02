-- Runs of live mentions without a pause of more than half an hour.
-- uses: live_mentions
WITH paused AS (
    SELECT *, epoch(created_utc) - lag(epoch(created_utc)) OVER (PARTITION BY ticker ORDER BY created_utc) AS pause
    FROM live_mentions
)
SELECT
    ticker, min(created_utc) AS burst_start, max(created_utc) AS burst_end, count(*) AS mention_count,
    count(*) >= 10 AS is_mention_spike
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY ticker ORDER BY created_utc) AS burst FROM paused)
GROUP BY ticker, burst
HAVING count(*) >= 5
