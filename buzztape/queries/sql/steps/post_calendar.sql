-- The UTC day, month and year of each post load.
SELECT
    post_id, created_utc, (created_utc AT TIME ZONE 'UTC')::DATE AS post_date,
    make_date(year(post_date), month(post_date), 1) AS post_month, year(post_date)::INT AS post_year
FROM raw_posts
