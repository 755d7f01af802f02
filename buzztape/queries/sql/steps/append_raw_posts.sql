-- The raw posts followed by the loaded export.
-- uses: load_posts
SELECT * EXCLUDE (ingested_at) FROM raw_posts UNION ALL SELECT * FROM load_posts
