-- The accepted vendor bars as raw prices.
-- uses: parsed_feed
SELECT
    ticker, price_date, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close,
    prices[4] AS adj_close, shares AS volume
FROM parsed_feed
WHERE accepted
