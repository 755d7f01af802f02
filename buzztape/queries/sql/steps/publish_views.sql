-- The rows and mentions of the models that are views.
-- uses: warehouse_build
SELECT * FROM warehouse_build WHERE layer <> 'marts'
