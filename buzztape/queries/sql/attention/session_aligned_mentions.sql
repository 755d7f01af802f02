-- Mentions credited to the next market close.
-- uses: mention_events latest_prices
SELECT sessions.*, mention_count >= 10 AS is_mention_spike, close, return_1d_pct, return_3d_pct
FROM (
    SELECT
        ticker, session_date, count(*) AS mention_count,
        count(*) FILTER (post_date <> session_date) AS carried_mentions
    FROM mention_events
    ASOF JOIN (SELECT closes_at, min(session_date) AS session_date FROM trading_days GROUP BY closes_at)
        ON created_utc < closes_at
    GROUP BY ALL
) AS sessions
LEFT JOIN latest_prices ON latest_prices.ticker = sessions.ticker AND price_date = session_date
