-- The first valid, timely delivery of each live post.
WITH messages AS (
    SELECT
        delivery_id, received_at,
        try_cast(payload AS JSON) AS message,
        [if(json_type(message, path) = 'VARCHAR', message ->> path, NULL)
         FOR path IN ['$.id', '$.title', '$.author']] AS texts,
        CASE WHEN json_type(message, '$.created_utc') IN ('BIGINT', 'UBIGINT')
            THEN (message ->> '$.created_utc')::HUGEINT
        END AS seconds
    FROM live_feed
)
SELECT
    delivery_id, texts[1] AS post_id, texts[2] AS title, texts[3] AS author,
    to_timestamp(seconds) AS created_utc, received_at,
    to_json(list_sort(list_distinct(regexp_extract_all(texts[2], '\$([A-Z]{1,5})', 1))))::VARCHAR AS tickers_mentioned
FROM messages
WHERE texts[1] <> '' AND texts[2] IS NOT NULL
    AND epoch_us(received_at) - seconds * 1000000 BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY texts[1], seconds ORDER BY received_at, delivery_id) = 1
