-- Returns after spikes by size, short interest and sector.
-- uses: reported_days
SELECT
    CASE
        WHEN market_cap IS NULL THEN 'unknown'
        WHEN market_cap >= 5000000000 THEN 'large_cap'
        ELSE if(passes, 'shorted_small_cap', 'other_small_cap')
    END AS segment,
    sector, count(*) AS spikes, count(return_3d_pct) AS judged_spikes,
    count(*) FILTER (abs(return_3d_pct) >= 5) AS predictive_spikes,
    mean(return_3d_pct) AS avg_return_3d_pct, mean(abs(return_3d_pct)) AS avg_abs_return_3d_pct
FROM reported_days LEFT JOIN listings USING (ticker)
WHERE is_mention_spike
GROUP BY ALL
