-- One row of attention, prices and signals per ticker and day.
-- uses: daily_counts latest_prices
SELECT
    ticker, post_date, mention_count, total_score, close, volume, daily_return_pct,
    return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct,
    mention_count >= 10 AS is_mention_spike,
    CASE
        WHEN is_mention_spike AND daily_return_pct < -2 THEN 'BULLISH_DIVERGENCE'
        WHEN mention_count < 5 AND daily_return_pct > 5 THEN 'BEARISH_DIVERGENCE'
        ELSE 'NORMAL'
    END AS divergence_signal,
    ((200 * talk + usual_talk) // (2 * usual_talk)) / 100 AS mention_anomaly_score,
    sign(trade) * ((200 * abs(trade) + usual_trade) // (2 * usual_trade)) / 100 AS volume_anomaly_score,
    CASE
        WHEN talk >= 3 * usual_talk AND trade >= 2 * usual_trade THEN 'HIGH_ANOMALY'
        WHEN talk >= 2 * usual_talk THEN 'MEDIUM_ANOMALY'
        ELSE 'NORMAL'
    END AS anomaly_level
FROM (
    SELECT
        *,
        mention_count * count(*) OVER recent AS talk,
        sum(mention_count) OVER recent AS usual_talk,
        volume::HUGEINT * count(volume) OVER recent * sign(sum(volume) OVER recent) AS trade,
        nullif(abs(sum(volume) OVER recent), 0) AS usual_trade
    FROM daily_counts
    LEFT JOIN (SELECT *, price_date AS post_date FROM latest_prices) USING (ticker, post_date)
    WINDOW recent AS (PARTITION BY ticker ORDER BY post_date ROWS 6 PRECEDING)
)
