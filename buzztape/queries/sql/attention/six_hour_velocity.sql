-- The busiest trailing six hours of each ticker-day.
-- uses: mention_events
SELECT
    ticker, post_date, count(*) AS mention_count, max(recent) AS peak_6h_mentions,
    first(created_utc ORDER BY recent DESC, created_utc) AS peak_at,
    (peak_6h_mentions / 6) / (mention_count / 24) AS velocity_ratio
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY ticker ORDER BY epoch_us(created_utc) RANGE 21599999999 PRECEDING) AS recent
    FROM mention_events
)
GROUP BY ticker, post_date
