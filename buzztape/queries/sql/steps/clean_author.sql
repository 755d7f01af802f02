-- Authors without placeholder accounts.
SELECT post_id, author, nullif(nullif(author, '[deleted]'), 'AutoModerator') AS clean_author FROM raw_posts
