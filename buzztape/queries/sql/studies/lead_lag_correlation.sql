-- The correlation of attention with earlier and later moves.
-- uses: daily_counts numbered_bars
WITH pairs AS (
    SELECT bar.ticker, lag_bars, abs(other.close_return_pct) AS size, coalesce(mention_count, 0) AS talk
    FROM (SELECT *, unnest(range(-5, 6))::INT AS lag_bars FROM numbered_bars) AS bar
    LEFT JOIN daily_counts ON daily_counts.ticker = bar.ticker AND post_date = bar.price_date
    LEFT JOIN numbered_bars AS other ON other.ticker = bar.ticker AND other.bar_no = bar.bar_no + lag_bars
)
SELECT
    ticker, lag_bars, count(size) AS pair_count,
    CASE WHEN count(size) >= 3 AND count(DISTINCT size) > 1 AND count(DISTINCT talk) FILTER (size >= 0) > 1
        THEN corr(talk, size)
    END AS correlation
FROM pairs
GROUP BY ticker, lag_bars
