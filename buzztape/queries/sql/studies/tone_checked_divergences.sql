-- Divergences by whether the titles bear them out.
-- uses: signal_days daily_title_tone
SELECT
    divergence_signal,
    CASE
        WHEN bullish_posts = bearish_posts THEN 'unclear'
        WHEN divergence_signal = 'BULLISH_DIVERGENCE' AND bullish_posts > bearish_posts THEN 'confirmed'
        WHEN divergence_signal = 'BEARISH_DIVERGENCE' AND bearish_posts > bullish_posts THEN 'confirmed'
        ELSE 'contradicted'
    END AS verdict,
    count(*) AS ticker_days,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY divergence_signal) AS share_pct,
    mean(return_3d_pct) AS avg_return_3d_pct, mean(return_10d_pct) AS avg_return_10d_pct
FROM signal_days JOIN daily_title_tone USING (ticker, post_date)
WHERE divergence_signal <> 'NORMAL'
GROUP BY divergence_signal, verdict
