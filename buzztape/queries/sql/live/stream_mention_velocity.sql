-- Live mentions per ticker and six-hour period.
-- uses: live_mentions
SELECT
    ticker, to_timestamp(hour_no * 3600) AS window_start, to_timestamp((hour_no + 6) * 3600) AS window_end,
    count(*) AS mention_count, count(*) / 6 AS mentions_per_hour
FROM (SELECT ticker, floor(epoch(created_utc) / 3600) - unnest(range(6)) AS hour_no FROM live_mentions)
GROUP BY ticker, hour_no
