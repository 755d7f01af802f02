-- The area under the ROC curve of four signals, from mid-ranks.
-- uses: signal_days
WITH readings AS (
    UNPIVOT (
        SELECT
            abs(return_3d_pct) >= 5 AS moved, mention_count::DOUBLE AS mention_count,
            total_score::DOUBLE AS total_score, mention_anomaly_score, volume_anomaly_score
        FROM signal_days
        WHERE return_3d_pct IS NOT NULL
    )
    ON COLUMNS(* EXCLUDE (moved)) INTO NAME signal_name VALUE reading
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM readings
    WINDOW rising AS (PARTITION BY signal_name ORDER BY reading)
)
SELECT
    signal_name, count(moved) AS judged_days, count(*) FILTER (moved) AS move_days,
    (sum(mid_rank) FILTER (moved) - move_days * (move_days + 1) / 2)
        / nullif(move_days * (judged_days - move_days), 0) AS auc
FROM (
    SELECT unnest(['mention_count', 'total_score', 'mention_anomaly_score', 'volume_anomaly_score']) AS signal_name
)
LEFT JOIN ranked USING (signal_name)
GROUP BY signal_name
