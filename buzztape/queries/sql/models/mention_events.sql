-- Every dated pair of post and ticker.
-- uses: listed_tickers
SELECT DISTINCT
    post_id, ticker, created_utc, post_date, nullif(clean_author, '') AS known_author, score, num_comments
FROM (SELECT *, unnest(tickers) AS ticker FROM listed_tickers)
WHERE ticker IS NOT NULL AND created_utc IS NOT NULL
