-- Posts whose stored list does not match their title.
-- uses: listed_tickers
SELECT
    post_id, tickers_mentioned AS stored_tickers, to_json(tagged)::VARCHAR AS repaired_tickers,
    if(tickers IS NULL, 'unreadable', 'different') AS reason
FROM (
    SELECT *, list_sort(list_distinct(regexp_extract_all(title, '\$([A-Z]{1,5})', 1))) AS tagged
    FROM listed_tickers
)
WHERE list_sort(tickers) IS DISTINCT FROM tagged
