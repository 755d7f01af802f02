-- Attention and volume against the rolling baseline, in whole-number arithmetic.
-- uses: numbered_panel
SELECT
    ticker, post_date, mention_count, total_score, volume, daily_return_pct, return_3d_pct,
    divergence_signal, is_mention_spike, avg_mentions_7d, avg_score_7d, avg_volume_7d,
    ((200 * talk + usual_talk) // (2 * usual_talk)) / 100 AS mention_anomaly_score,
    sign(trade) * ((200 * abs(trade) + usual_trade) // (2 * usual_trade)) / 100 AS volume_anomaly_score,
    CASE
        WHEN talk >= 3 * usual_talk AND trade >= 2 * usual_trade THEN 'HIGH_ANOMALY'
        WHEN talk >= 2 * usual_talk THEN 'MEDIUM_ANOMALY'
        ELSE 'NORMAL'
    END AS anomaly_level,
    (talk >= 3 * usual_talk AND abs(return_3d_pct) >= 5) IS TRUE AS anomaly_was_predictive
FROM (
    SELECT
        *,
        mean(mention_count) OVER recent AS avg_mentions_7d,
        mean(total_score) OVER recent AS avg_score_7d,
        mean(volume) OVER recent AS avg_volume_7d,
        mention_count * count(*) OVER recent AS talk,
        sum(mention_count) OVER recent AS usual_talk,
        volume::HUGEINT * count(volume) OVER recent * sign(sum(volume) OVER recent) AS trade,
        nullif(abs(sum(volume) OVER recent), 0) AS usual_trade
    FROM numbered_panel
    WHERE ticker IS NOT NULL
    WINDOW recent AS (PARTITION BY ticker ORDER BY post_date NULLS LAST, bar_no ROWS 6 PRECEDING)
)
