-- Each valid bar's change and range.
-- uses: staged_prices
SELECT ticker, price_date, open, high, low, close, volume, daily_change, daily_range, raw_volume FROM staged_prices
