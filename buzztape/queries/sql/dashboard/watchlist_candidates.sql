-- The most mentioned listed companies that are not tracked.
-- uses: daily_counts
SELECT (row_number() OVER (ORDER BY total_mentions DESC, ticker))::INT AS place, *
FROM (
    SELECT
        ticker, company_name, sum(mention_count)::BIGINT AS total_mentions,
        count(*) FILTER (mention_count >= 10) AS spike_days, max(post_date) AS last_mention_date
    FROM daily_counts JOIN listings USING (ticker) ANTI JOIN watchlist USING (ticker)
    GROUP BY ALL
)
QUALIFY place <= 20
