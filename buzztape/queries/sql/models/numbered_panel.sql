-- Mention days with their bars, signals and each bar's place in its series.
-- uses: ticker_mentions numbered_movements
SELECT
    *,
    mention_count >= 10 AS is_mention_spike,
    CASE
        WHEN is_mention_spike AND daily_return_pct < -2 THEN 'BULLISH_DIVERGENCE'
        WHEN mention_count < 5 AND daily_return_pct > 5 THEN 'BEARISH_DIVERGENCE'
        ELSE 'NORMAL'
    END AS divergence_signal
FROM ticker_mentions
LEFT JOIN (
    SELECT
        ticker, price_date AS post_date, bar_no, open, close, volume, daily_return_pct, daily_range,
        return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct, is_big_move, is_huge_move
    FROM numbered_movements
) USING (ticker, post_date)
