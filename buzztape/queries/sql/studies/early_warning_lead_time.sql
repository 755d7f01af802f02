-- The spike alerts before each huge move.
-- uses: mention_events latest_prices
WITH alerts AS (
    SELECT ticker, post_date, list(created_utc ORDER BY created_utc)[10] AS alert_at
    FROM mention_events
    GROUP BY ticker, post_date
    HAVING count(*) >= 10
)
SELECT
    bars.ticker, price_date, daily_return_pct,
    count(*) FILTER (post_date < price_date) > 0 AS was_warned,
    min(alert_at) FILTER (post_date < price_date) AS first_alert_at,
    (epoch_us(closes_at) - epoch_us(first_alert_at)) / 3600e6 AS lead_hours,
    count(*) FILTER (post_date = price_date) > 0 AS same_day_alert
FROM latest_prices AS bars
LEFT JOIN alerts ON alerts.ticker = bars.ticker AND post_date BETWEEN price_date - 2 AND price_date
LEFT JOIN trading_days ON session_date = price_date
WHERE abs(daily_return_pct) >= 10
GROUP BY bars.ticker, price_date, daily_return_pct, closes_at
