-- The vendor bars that a load picks, with the first fault of each.
-- uses: parsed_feed
SELECT
    ticker, bar_date, cells[1] AS open, cells[2] AS high, cells[3] AS low, cells[4] AS close,
    cells[5] AS volume, fetched_at, price_date,
    CASE
        WHEN price_date IS NULL THEN 'bad_date'
        WHEN prices[1] IS NULL AND open NOT IN ('', 'NaN') THEN 'bad_open'
        WHEN prices[2] IS NULL AND high NOT IN ('', 'NaN') THEN 'bad_high'
        WHEN prices[3] IS NULL AND low NOT IN ('', 'NaN') THEN 'bad_low'
        WHEN prices[4] IS NULL AND close NOT IN ('', 'NaN') THEN 'bad_close'
        WHEN NOT accepted THEN 'bad_volume'
    END AS reject_reason
FROM parsed_feed
