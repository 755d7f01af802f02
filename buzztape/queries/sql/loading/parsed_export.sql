-- Every export row with its cells filled and read. A null count marks a cell that rejects the row.
SELECT
    *,
    if(score = '', 0, try_cast(trunc(try_cast(numbers[1] AS DECIMAL(38, 18))) AS BIGINT)) AS votes,
    if(num_comments = '', 0, try_cast(trunc(try_cast(numbers[2] AS DECIMAL(38, 18))) AS BIGINT)) AS comments,
    floor(try_cast(numbers[3] AS DOUBLE)) AS seconds,
    to_timestamp(if(seconds BETWEEN -62135596800 AND 253402300799, seconds, NULL)) AS posted_at,
    list_sort(list_distinct(regexp_extract_all(title, '\$([A-Z]{1,5})', 1))) AS tickers,
    votes IS NOT NULL AND comments IS NOT NULL AS accepted
FROM (
    SELECT
        *,
        [regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
         FOR cell IN [score, num_comments, created_utc]] AS numbers
    FROM (SELECT coalesce(COLUMNS(*), '') FROM post_export)
)
