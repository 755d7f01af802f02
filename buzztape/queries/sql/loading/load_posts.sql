-- The accepted export rows as raw posts.
-- uses: parsed_export
SELECT
    id AS post_id, 'wallstreetbets' AS subreddit, title, '' AS body, author, votes AS score,
    comments AS num_comments, posted_at AS created_utc, to_json(tickers)::VARCHAR AS tickers_mentioned,
    to_json({'id': id, 'title': title, 'score': parsed_export.score, 'link': full_link})::VARCHAR AS raw_json
FROM parsed_export
WHERE accepted
