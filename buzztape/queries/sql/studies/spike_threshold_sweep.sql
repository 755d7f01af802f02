-- Hit rates over a grid of cutoffs, horizons and move sizes.
-- uses: horizon_returns
SELECT
    min_mentions, horizon_days, move_pct,
    count(gain) AS judged_days,
    count(*) FILTER (mention_count >= min_mentions) AS signals,
    count(*) FILTER (abs(gain) >= move_pct) AS moves,
    count(*) FILTER (mention_count >= min_mentions AND abs(gain) >= move_pct) AS hits,
    100 * hits / nullif(signals, 0) AS precision_pct,
    100 * hits / nullif(moves, 0) AS recall_pct,
    (hits / nullif(signals, 0)) / (nullif(moves, 0) / judged_days) AS lift
FROM (
    SELECT *, unnest([2, 5, 10]) AS move_pct
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS horizon_days FROM (SELECT unnest([1, 5, 10, 20, 50]) AS min_mentions))
)
LEFT JOIN horizon_returns USING (horizon_days)
GROUP BY min_mentions, horizon_days, move_pct
