-- The rows and mentions of each model.
-- uses: price_movements anomaly_detection ticker_scorecard
SELECT
    model, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count,
    mentions::BIGINT AS mention_total
FROM (
    SELECT 'staged_posts', 'staging', count(*), NULL FROM staged_posts
    UNION ALL SELECT 'staged_prices', 'staging', count(*), NULL FROM staged_prices
    UNION ALL SELECT 'ticker_mentions', 'intermediate', count(*), sum(mention_count) FROM ticker_mentions
    UNION ALL SELECT 'price_movements', 'intermediate', count(*), NULL FROM price_movements
    UNION ALL SELECT 'mention_price_panel', 'intermediate', count(*), sum(mention_count) FROM mention_price_panel
    UNION ALL SELECT 'lag_analysis', 'marts', count(*), sum(mention_count) FROM lag_analysis
    UNION ALL SELECT 'anomaly_detection', 'marts', count(*), sum(mention_count) FROM anomaly_detection
    UNION ALL SELECT 'ticker_scorecard', 'marts', count(*), sum(total_mentions) FROM ticker_scorecard
) AS built(model, layer, row_count, mentions)
