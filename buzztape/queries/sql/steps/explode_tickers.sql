-- Every element of every staged post's list.
-- uses: listed_tickers
SELECT
    post_id, subreddit, post_date, post_month, post_year, score, num_comments, has_ticker, is_high_engagement,
    unnest(tickers) AS ticker
FROM listed_tickers
