-- The export with empty text for missing cells.
SELECT coalesce(COLUMNS(*), '') FROM post_export
