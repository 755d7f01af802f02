-- The rows and mentions of the marts.
-- uses: warehouse_build
SELECT * FROM warehouse_build WHERE layer = 'marts'
