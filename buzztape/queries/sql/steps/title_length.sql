-- Code points per title.
SELECT post_id, title, length(title)::INT AS title_length FROM raw_posts
