-- Staged bars in series order with their forward returns.
-- uses: staged_prices
SELECT
    *,
    [sign(c - close) * floor(abs(c - close) / close * 1e6 + 0.5 + 1e-9) / 1e4 + 0.0 FOR c IN later] AS gains,
    gains[1] AS return_1d_pct, gains[2] AS return_3d_pct, gains[3] AS return_5d_pct, gains[4] AS return_10d_pct,
    (abs(daily_return_pct) >= 5) IS TRUE AS is_big_move,
    (abs(daily_return_pct) >= 10) IS TRUE AS is_huge_move
FROM (
    SELECT
        *,
        row_number() OVER series AS bar_no,
        [lead(close, 1) OVER series, lead(close, 3) OVER series,
         lead(close, 5) OVER series, lead(close, 10) OVER series] AS later
    FROM staged_prices
    WINDOW series AS (
        PARTITION BY ticker
        ORDER BY price_date, ingested_at, close, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
            volume NULLS FIRST
    )
)
