-- Delivered posting times and their instants.
-- uses: parsed_export
SELECT id, created_utc AS delivered, posted_at AS created_utc FROM parsed_export
