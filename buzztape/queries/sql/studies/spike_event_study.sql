-- Market-adjusted returns around spikes.
-- uses: daily_counts numbered_bars
WITH bars AS (
    SELECT *, close_return_pct - mean(close_return_pct) OVER (PARTITION BY price_date) AS excess FROM numbered_bars
)
SELECT *, sum(avg_excess_pct) OVER (ORDER BY bar_offset) AS cumulative_excess_pct
FROM (
    SELECT
        (near.bar_no - spike.bar_no)::INT AS bar_offset, count(*) AS event_count,
        mean(near.excess) AS avg_excess_pct, mean(abs(near.excess)) AS avg_abs_excess_pct,
        stddev_samp(near.excess) AS stddev_excess_pct
    FROM daily_counts
    JOIN bars AS spike ON spike.ticker = daily_counts.ticker AND spike.price_date = post_date
    JOIN bars AS near ON near.ticker = spike.ticker AND near.bar_no BETWEEN spike.bar_no - 5 AND spike.bar_no + 10
    WHERE mention_count >= 10 AND near.excess IS NOT NULL
    GROUP BY ALL
)
