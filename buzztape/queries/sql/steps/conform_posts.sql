-- The rows that a post load would store.
-- uses: load_posts
SELECT * FROM load_posts
