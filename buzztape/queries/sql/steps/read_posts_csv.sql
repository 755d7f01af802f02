-- The export as it must come back from CSV files: unchanged, but for missing cells.
-- uses: fill_missing
SELECT * FROM fill_missing
