-- The bars that a price load would store.
-- uses: load_prices
SELECT * FROM load_prices
