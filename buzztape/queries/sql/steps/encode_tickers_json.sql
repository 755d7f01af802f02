-- The stored ticker list of each export title.
-- uses: parsed_export
SELECT id, title, to_json(tickers)::VARCHAR AS tickers_mentioned FROM parsed_export
