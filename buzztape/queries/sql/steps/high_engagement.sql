-- Scores against the engagement cutoff.
SELECT post_id, score, (score >= 1000) IS TRUE AS is_high_engagement FROM raw_posts
