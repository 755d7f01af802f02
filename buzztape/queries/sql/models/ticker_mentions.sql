-- Daily attention per ticker.
-- uses: listed_tickers
SELECT
    ticker, post_date, post_month, post_year,
    count(*) AS mention_count,
    sum(score)::BIGINT AS total_score,
    mean(score) AS avg_score,
    sum(num_comments)::BIGINT AS total_comments,
    count(*) FILTER (score >= 1000) AS high_engagement_posts,
    count(*) / 24 AS mentions_per_hour
FROM (SELECT *, unnest(tickers) AS ticker FROM listed_tickers)
GROUP BY ALL
