-- Runs of spike days and the closes around them.
-- uses: daily_counts latest_prices
WITH spikes AS (
    SELECT *, post_date - lag(post_date) OVER (PARTITION BY ticker ORDER BY post_date) AS pause
    FROM daily_counts
    WHERE mention_count >= 10
),
episodes AS (
    SELECT
        ticker, min(post_date) AS start_date, max(post_date) AS end_date, count(*) AS spike_days,
        sum(mention_count)::BIGINT AS spike_mentions, max(mention_count) AS peak_mentions,
        first(post_date ORDER BY mention_count DESC, post_date) AS peak_date
    FROM (SELECT *, count(*) FILTER (pause > 3) OVER (PARTITION BY ticker ORDER BY post_date) AS episode FROM spikes)
    GROUP BY ticker, episode
)
SELECT
    episodes.*, earlier.close AS close_before, later.close AS close_after,
    (close_after - close_before) / close_before * 100 AS change_pct
FROM episodes
ASOF LEFT JOIN latest_prices AS earlier ON earlier.ticker = episodes.ticker AND start_date > earlier.price_date
ASOF LEFT JOIN latest_prices AS later ON later.ticker = episodes.ticker AND end_date <= later.price_date
