-- What each export file delivers.
-- uses: parsed_export
SELECT
    export_file,
    count(*) AS rows_read,
    count(*) FILTER (accepted) AS rows_loaded,
    rows_read - rows_loaded AS rows_rejected,
    count(DISTINCT id) FILTER (accepted) AS distinct_posts,
    sum(if(accepted, votes, 0))::BIGINT AS total_score
FROM parsed_export
GROUP BY export_file
