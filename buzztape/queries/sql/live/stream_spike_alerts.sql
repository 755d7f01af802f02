-- The tenth live mention of each ticker-day.
-- uses: live_mentions
SELECT
    ticker, post_date, post_id AS trigger_post_id, received_at AS alert_at,
    first(received_at) OVER arrival AS first_seen_at
FROM live_mentions
WINDOW arrival AS (PARTITION BY ticker, post_date ORDER BY received_at, delivery_id)
QUALIFY row_number() OVER arrival = 10
