-- The share of ticker-days with each divergence signal.
-- uses: lag_analysis
SELECT
    divergence_signal, count(mention_count) AS ticker_days,
    100 * ticker_days / (SELECT nullif(count(*), 0) FROM lag_analysis) AS share_pct
FROM (SELECT unnest(['BULLISH_DIVERGENCE', 'BEARISH_DIVERGENCE', 'NORMAL']) AS divergence_signal)
LEFT JOIN lag_analysis USING (divergence_signal)
GROUP BY divergence_signal
