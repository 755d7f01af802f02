-- The day, month and year of each valid bar.
-- uses: staged_prices
SELECT ticker, price_date, trade_date, trade_month, trade_year FROM staged_prices
