-- Post loads with an id and a title.
SELECT * FROM raw_posts WHERE post_id IS NOT NULL AND title IS NOT NULL
