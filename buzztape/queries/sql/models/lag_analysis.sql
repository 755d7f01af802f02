-- The strongest horizon and the spike's outcome for each mention day.
-- uses: mention_price_panel
SELECT
    ticker, post_date, post_month, post_year, mention_count, total_score, avg_score, total_comments,
    high_engagement_posts, mentions_per_hour, is_mention_spike, open, close, volume, daily_return_pct,
    return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct, is_big_move, is_huge_move, divergence_signal,
    if(
        list_count(sizes) = 4,
        ['1 day', '3 days', '5 days', '10 days'][list_position(sizes, list_max(sizes))],
        '10 days'
    ) AS strongest_return_horizon,
    CASE if(is_mention_spike, sizes[2] >= 5, NULL)
        WHEN true THEN 'PREDICTIVE' WHEN false THEN 'NOT_PREDICTIVE' ELSE 'NO_SPIKE'
    END AS spike_prediction_result
FROM (
    SELECT *, [abs(gain) FOR gain IN [return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct]] AS sizes
    FROM mention_price_panel
)
