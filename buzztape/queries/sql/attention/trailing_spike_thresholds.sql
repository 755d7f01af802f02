-- Each day against the 90th percentile of its ticker's mention days in the ninety days before.
-- uses: daily_counts
SELECT
    today.ticker, today.post_date, today.mention_count, count(earlier.ticker)::INT AS history_rows,
    if(
        history_rows >= 10,
        list(earlier.mention_count ORDER BY earlier.mention_count)[(9 * history_rows + 9) // 10],
        NULL
    ) AS spike_threshold,
    (today.mention_count > spike_threshold) IS TRUE AS is_trailing_spike
FROM daily_counts AS today
LEFT JOIN daily_counts AS earlier
    ON earlier.ticker = today.ticker AND today.post_date - earlier.post_date BETWEEN 1 AND 90
GROUP BY today.ticker, today.post_date, today.mention_count
