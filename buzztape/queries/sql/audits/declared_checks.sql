-- The outcome of the checks in the example rules file. Each line of the inner query is one checked value.
-- uses: staged_posts price_movements anomaly_detection ticker_scorecard
WITH checked(number, failing, size) AS (
    SELECT 1, created_utc IS NULL, 1 FROM staged_posts
    UNION ALL SELECT 2, volume IS NULL, 1 FROM staged_prices
    UNION ALL SELECT 3, ticker IS NULL, 1 FROM ticker_mentions
    UNION ALL SELECT 4, post_date IS NULL, 1 FROM lag_analysis
    UNION ALL SELECT 5, ticker IS NULL, 1 FROM anomaly_detection
    UNION ALL SELECT 6, count(ticker || price_date) > 1, count(*) FROM price_movements GROUP BY ticker, price_date
    UNION ALL SELECT 7, count(ticker || post_date) > 1, count(*) FROM lag_analysis GROUP BY ticker, post_date
    UNION ALL SELECT 8, count(ticker) > 1, count(*) FROM ticker_scorecard GROUP BY ticker
    UNION ALL
    SELECT 9, subreddit NOT IN ('wallstreetbets', 'investing', 'stocks', 'options'), count(*)
    FROM staged_posts GROUP BY subreddit
    UNION ALL SELECT 10, post_year NOT IN (2020, 2021, 2022), count(*) FROM mention_price_panel GROUP BY post_year
    UNION ALL
    SELECT 11, anomaly_level NOT IN ('NORMAL', 'MEDIUM_ANOMALY', 'HIGH_ANOMALY'), count(*)
    FROM anomaly_detection GROUP BY anomaly_level
),
declared(number, model, column_names, check_name) AS (
    VALUES
        (1, 'staged_posts', 'created_utc', 'not_null'),
        (2, 'staged_prices', 'volume', 'not_null'),
        (3, 'ticker_mentions', 'ticker', 'not_null'),
        (4, 'lag_analysis', 'post_date', 'not_null'),
        (5, 'anomaly_detection', 'ticker', 'not_null'),
        (6, 'price_movements', 'ticker,price_date', 'unique'),
        (7, 'lag_analysis', 'ticker,post_date', 'unique'),
        (8, 'ticker_scorecard', 'ticker', 'unique'),
        (9, 'staged_posts', 'subreddit', 'accepted_values'),
        (10, 'mention_price_panel', 'post_year', 'accepted_values'),
        (11, 'anomaly_detection', 'anomaly_level', 'accepted_values')
)
SELECT
    model, column_names, check_name, coalesce(sum(size), 0)::BIGINT AS checked_rows,
    coalesce(sum(size) FILTER (failing), 0)::BIGINT AS failing_rows, count(*) FILTER (failing) AS failures,
    failures = 0 AS passed
FROM declared
LEFT JOIN checked USING (number)
GROUP BY model, column_names, check_name
