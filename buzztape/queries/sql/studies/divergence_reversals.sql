-- The ten bars after each divergence.
-- uses: signal_days numbered_bars
SELECT
    days.ticker, post_date, divergence_signal, count(later.close)::INT AS bars_seen,
    (min(later.bar_no - bar.bar_no) FILTER (
        if(divergence_signal = 'BULLISH_DIVERGENCE', later.close >= bar.open, later.close <= bar.open)
    ))::INT AS bars_to_reversal,
    max((later.close - bar.close) / bar.close * 100) AS best_return_pct,
    min((later.close - bar.close) / bar.close * 100) AS worst_return_pct
FROM signal_days AS days
JOIN numbered_bars AS bar ON bar.ticker = days.ticker AND bar.price_date = post_date
LEFT JOIN numbered_bars AS later
    ON later.ticker = bar.ticker AND later.bar_no BETWEEN bar.bar_no + 1 AND bar.bar_no + 10
WHERE divergence_signal <> 'NORMAL'
GROUP BY ALL
