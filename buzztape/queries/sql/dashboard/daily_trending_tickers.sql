-- Each day's five most mentioned tickers.
-- uses: ticker_mentions
WITH placed AS (
    SELECT
        post_date,
        (row_number() OVER (PARTITION BY post_date ORDER BY mention_count DESC, ticker))::INT AS place,
        ticker, mention_count,
        100 * mention_count / sum(mention_count) OVER (PARTITION BY post_date) AS share_pct
    FROM ticker_mentions
    WHERE ticker IS NOT NULL AND post_date IS NOT NULL
)
SELECT placed.*, eve.place AS previous_place
FROM placed LEFT JOIN placed AS eve ON eve.ticker = placed.ticker AND eve.post_date = placed.post_date - 1
WHERE placed.place <= 5
