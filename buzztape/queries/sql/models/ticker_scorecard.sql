-- The lag analysis summarised per ticker.
-- uses: lag_analysis
SELECT
    ticker,
    sum(mention_count)::BIGINT AS total_mentions,
    total_mentions / count(*) AS avg_daily_mentions,
    max(mention_count) AS peak_daily_mentions,
    count(*) FILTER (mention_count >= 10) AS total_spikes,
    mean(avg_score) AS avg_post_score,
    sum(total_comments)::BIGINT AS total_comments,
    sum(high_engagement_posts)::BIGINT AS total_high_engagement_posts,
    mean(daily_return_pct) AS avg_daily_return_pct,
    max(daily_return_pct) AS best_day_return_pct,
    min(daily_return_pct) AS worst_day_return_pct,
    count(*) FILTER (abs(daily_return_pct) >= 5) AS total_big_moves,
    count(*) FILTER (abs(daily_return_pct) >= 10) AS total_huge_moves,
    mean(return_1d_pct) AS avg_return_1d_after_mention,
    mean(return_3d_pct) AS avg_return_3d_after_mention,
    mean(return_5d_pct) AS avg_return_5d_after_mention,
    mean(return_10d_pct) AS avg_return_10d_after_mention,
    count(*) FILTER (mention_count >= 10 AND abs(return_3d_pct) >= 5) AS predictive_spikes,
    count(return_3d_pct) FILTER (mention_count >= 10) - predictive_spikes AS non_predictive_spikes,
    ((20000 * predictive_spikes + total_spikes) // nullif(2 * total_spikes, 0)) / 100 AS spike_accuracy_pct,
    count(*) FILTER (divergence_signal = 'BULLISH_DIVERGENCE') AS bullish_divergences,
    count(*) FILTER (divergence_signal = 'BEARISH_DIVERGENCE') AS bearish_divergences
FROM lag_analysis
GROUP BY ticker
