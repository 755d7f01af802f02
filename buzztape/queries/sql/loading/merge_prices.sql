-- The standing bars merged with the vendor's.
-- uses: latest_prices parsed_feed
WITH delivered AS (
    SELECT DISTINCT ON (ticker, price_date)
        ticker, price_date, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
        shares AS volume
    FROM parsed_feed
    WHERE accepted AND prices[4] > 0
    ORDER BY ticker, price_date, fetched_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC
)
SELECT delivered.*, stored.close AS replaced_close, if(stored.close IS NULL, 'inserted', 'replaced') AS merge_action
FROM delivered LEFT JOIN latest_prices AS stored USING (ticker, price_date)
UNION ALL
SELECT ticker, price_date, open, high, low, close, volume, NULL, 'kept'
FROM latest_prices ANTI JOIN delivered USING (ticker, price_date)
