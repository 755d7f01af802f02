-- The watchlist's vendor bars that are not outside the period, read and judged.
SELECT
    ticker, bar_date, cells, fetched_at,
    try_cast(regexp_extract(bar_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS price_date,
    [if(isfinite(try_cast(n AS DOUBLE)), try_cast(n AS DOUBLE), NULL) FOR n IN numbers[1:4]] AS prices,
    try_cast(trunc(try_cast(numbers[5] AS DECIMAL(38, 18))) AS BIGINT) AS shares,
    price_date IS NOT NULL
        AND list_count(prices) + (shares IS NOT NULL)::INT = len([c FOR c IN cells IF c NOT IN ('', 'NaN')])
        AS accepted
FROM (
    SELECT
        *,
        [open, high, low, close, volume] AS cells,
        [regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) FOR cell IN cells] AS numbers
    FROM price_feed SEMI JOIN watchlist USING (ticker)
)
WHERE (price_date BETWEEN '2020-01-01' AND '2022-12-30') IS NOT FALSE
