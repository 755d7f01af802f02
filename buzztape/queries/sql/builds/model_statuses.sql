-- What a checked build does with each model.
-- uses: warehouse_build quality_report
SELECT
    model,
    CASE
        WHEN list_contains(failed, model) THEN 'failed'
        WHEN layer = 'staging' THEN 'built'
        WHEN model = 'ticker_mentions' THEN if(list_contains(failed, 'staged_posts'), 'skipped', 'built')
        WHEN model = 'price_movements' THEN if(list_contains(failed, 'staged_prices'), 'skipped', 'built')
        ELSE if(failed IS NULL, 'built', 'skipped')
    END AS status,
    if(status = 'skipped', NULL, row_count) AS row_count
FROM (SELECT *, (SELECT list(model) FROM quality_report WHERE NOT passed) AS failed FROM warehouse_build)
