-- Each valid bar's return from open to close.
-- uses: staged_prices
SELECT ticker, price_date, open, close, daily_return_pct FROM staged_prices
