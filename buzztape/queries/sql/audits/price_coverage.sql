-- Mention days by whether, and why not, they have a price.
-- uses: ticker_mentions staged_prices
SELECT
    CASE
        WHEN ticker IS NULL OR post_date IS NULL THEN 'unusable'
        WHEN list_contains(priced_days, post_date) THEN 'priced'
        WHEN priced_days IS NULL THEN 'no_prices'
        WHEN post_date < list_min(priced_days) OR post_date > list_max(priced_days) THEN 'outside_history'
        WHEN post_date NOT IN (SELECT session_date FROM trading_days) THEN 'market_closed'
        ELSE 'missing_bar'
    END AS coverage,
    count(*) AS ticker_days,
    sum(mention_count)::BIGINT AS mentions,
    count(*) FILTER (mention_count >= 10) AS spikes,
    count(DISTINCT ticker) AS tickers
FROM ticker_mentions
LEFT JOIN (SELECT ticker, list(DISTINCT price_date) AS priced_days FROM staged_prices GROUP BY ticker) USING (ticker)
GROUP BY coverage
