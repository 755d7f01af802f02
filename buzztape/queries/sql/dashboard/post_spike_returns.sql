-- Mean forward returns over each ticker's spike days.
-- uses: lag_analysis
SELECT
    ticker, count(*) AS spikes, count(return_3d_pct) AS judged_spikes,
    mean(return_1d_pct) AS avg_return_1d_pct,
    mean(return_3d_pct) AS avg_return_3d_pct,
    mean(return_5d_pct) AS avg_return_5d_pct,
    mean(return_10d_pct) AS avg_return_10d_pct
FROM lag_analysis
WHERE is_mention_spike
GROUP BY ticker
