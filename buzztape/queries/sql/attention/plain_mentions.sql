-- Posts that name a listed company, found by trying every listing on every title.
-- uses: staged_posts
WITH titles AS (
    SELECT
        post_date,
        regexp_extract_all(title, '\$([A-Z]{1,5})', 1) AS tags,
        ' ' || coalesce(array_to_string(regexp_extract_all(title, '[\pL\pN]+'), ' '), '') || ' ' AS spaced,
        lower(spaced) AS lowered
    FROM staged_posts
    WHERE post_date IS NOT NULL
),
companies AS (
    SELECT
        ticker,
        ' ' || nullif(regexp_extract(ticker, '^[\pL\pN]+$'), '') || ' ' AS symbol,
        ' ' || nullif(lower(array_to_string(regexp_extract_all(company_name, '[\pL\pN]+'), ' ')), '') || ' ' AS phrase
    FROM listings
)
SELECT
    ticker, post_date, count(*) FILTER (way = 1) AS cashtag_posts, count(*) FILTER (way = 2) AS symbol_posts,
    count(*) FILTER (way = 3) AS name_posts, count(*) AS total_posts
FROM (
    SELECT
        ticker, post_date,
        CASE
            WHEN list_contains(tags, ticker) THEN 1
            WHEN contains(spaced, symbol) THEN 2
            WHEN contains(lowered, phrase) THEN 3
        END AS way
    FROM titles
    JOIN companies ON list_contains(tags, ticker) OR contains(spaced, symbol) OR contains(lowered, phrase)
)
GROUP BY ALL
