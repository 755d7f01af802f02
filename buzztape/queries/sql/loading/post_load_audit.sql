-- Accepted and rejected export rows.
-- uses: parsed_export
SELECT
    count(*) AS rows_read,
    count(*) FILTER (accepted) AS rows_loaded,
    rows_read - rows_loaded AS rows_failed,
    rows_read - count(votes) AS bad_score_rows,
    rows_read - count(comments) AS bad_comment_rows,
    count(*) FILTER (accepted AND posted_at IS NULL) AS undated_rows,
    ((2000 * rows_loaded + rows_read) // nullif(2 * rows_read, 0)) / 10 AS success_pct
FROM parsed_export
