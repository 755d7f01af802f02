-- Signal days against their ticker's 90th percentile of mentions, which is a multiple of a tenth.
-- uses: signal_days
SELECT
    ticker, post_date, mention_count, is_mention_spike,
    round(quantile_cont(mention_count, 0.9) OVER (PARTITION BY ticker), 1) AS spike_threshold,
    mention_count >= spike_threshold AS is_dynamic_spike,
    CASE if(is_dynamic_spike, abs(return_3d_pct) >= 5, NULL)
        WHEN true THEN 'PREDICTIVE' WHEN false THEN 'NOT_PREDICTIVE' ELSE 'NO_SPIKE'
    END AS dynamic_result
FROM signal_days
