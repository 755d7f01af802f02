-- The standing bar of each ticker and day, with its returns.
-- uses: staged_prices
WITH standing AS (
    SELECT DISTINCT ON (ticker, price_date)
        ticker, price_date, open, high, low, close, volume,
        count(*) OVER (PARTITION BY ticker, price_date) AS versions, daily_return_pct
    FROM staged_prices
    ORDER BY ticker, price_date, ingested_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC
),
followed AS (
    SELECT
        *,
        (close - lag(close) OVER series) / lag(close) OVER series * 100 AS close_return_pct,
        list(close) OVER (series ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS later
    FROM standing
    WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
)
SELECT
    * EXCLUDE (later, gains),
    gains[1] AS return_1d_pct, gains[3] AS return_3d_pct, gains[5] AS return_5d_pct, gains[10] AS return_10d_pct
FROM (
    SELECT *, [sign(c - close) * floor(abs(c - close) / close * 1e6 + 0.5 + 1e-9) / 1e4 + 0.0 FOR c IN later] AS gains
    FROM followed
)
