-- The results of buying every signal, after a cost on each side of the trade.
-- uses: signal_trades
SELECT
    strategy, horizon_days, cost_bps, count(*) AS trades, count(*) FILTER (received > paid) AS winners,
    100 * mean(received / paid) - 100 AS avg_net_return_pct,
    10000 * mean(gain) / (200 + mean(gain)) AS break_even_bps
FROM (
    SELECT *, 100 * (10000 + cost_bps) AS paid, (100 + gain) * (10000 - cost_bps) AS received
    FROM (SELECT *, unnest([0, 10, 25, 50, 100]) AS cost_bps FROM signal_trades)
)
GROUP BY strategy, horizon_days, cost_bps
