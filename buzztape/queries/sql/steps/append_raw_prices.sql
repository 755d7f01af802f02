-- The raw prices followed by the loaded vendor bars.
-- uses: load_prices
SELECT * EXCLUDE (ingested_at) FROM raw_prices UNION ALL SELECT * FROM load_prices
