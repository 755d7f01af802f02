-- Live mention days that disagree with their bar.
-- uses: live_mentions latest_prices
SELECT
    ticker, post_date, count(*) AS mention_count, daily_return_pct,
    if(daily_return_pct < 0, 'BULLISH_DIVERGENCE', 'BEARISH_DIVERGENCE') AS divergence_signal
FROM live_mentions JOIN (SELECT *, price_date AS post_date FROM latest_prices) USING (ticker, post_date)
GROUP BY ticker, post_date, daily_return_pct
HAVING (count(*) >= 10 AND daily_return_pct < -2) OR (count(*) < 5 AND daily_return_pct > 5)
