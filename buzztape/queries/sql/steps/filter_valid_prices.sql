-- Bar loads with a ticker, a date and a positive close.
-- uses: staged_prices
SELECT ticker, price_date, open, high, low, close, adj_close, volume, ingested_at FROM staged_prices
