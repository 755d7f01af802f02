-- The standing bars with their place in each ticker's series.
-- uses: latest_prices
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS bar_no FROM latest_prices
