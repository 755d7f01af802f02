-- The cashtags of the first ten export rows.
-- uses: parsed_export
SELECT
    (row_number() OVER (ORDER BY id, title))::INT AS row_no,
    id AS post_id, title, to_json(tickers)::VARCHAR AS tickers_mentioned
FROM parsed_export
QUALIFY row_no <= 10
