-- Bars that differ between their first load and their last.
-- uses: staged_prices
WITH ends AS (
    SELECT
        ticker, price_date,
        first(bar ORDER BY ingested_at, close DESC, open DESC) AS early,
        first(bar ORDER BY ingested_at DESC, close DESC, open DESC) AS late
    FROM staged_prices AS bar
    GROUP BY ticker, price_date
)
SELECT
    ticker, price_date, early.close AS first_close, late.close AS final_close,
    100 * (late.close - early.close) / early.close AS change_pct, late.ingested_at AS restated_at,
    ['lost', 'none', 'gained'][
        2 + if(abs(late.daily_return_pct) >= 5, 1, 0) - if(abs(early.daily_return_pct) >= 5, 1, 0)
    ] AS big_move_change
FROM ends
WHERE early.close <> late.close OR early.daily_return_pct IS DISTINCT FROM late.daily_return_pct
