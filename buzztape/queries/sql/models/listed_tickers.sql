-- Staged posts with their stored list decoded; null where it is not a JSON array.
-- uses: staged_posts
SELECT
    *,
    CASE WHEN json_type(try_cast(tickers_mentioned AS JSON)) = 'ARRAY'
        THEN from_json(try_cast(tickers_mentioned AS JSON), '["VARCHAR"]')
    END AS tickers
FROM staged_posts
