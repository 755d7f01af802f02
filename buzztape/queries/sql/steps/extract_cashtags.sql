-- The tickers that each export row tags.
-- uses: parsed_export
SELECT id, unnest(tickers) AS ticker FROM parsed_export
