-- The rows, mentions and spikes of each model, and the spikes that it would have with a cutoff of five.
-- uses: warehouse_build
SELECT model, row_count, mention_total, spikes::BIGINT AS spike_total, from_five::BIGINT AS days_from_five
FROM warehouse_build
LEFT JOIN (
    SELECT 'mention_price_panel', count(*) FILTER (is_mention_spike), count(*) FILTER (mention_count >= 5)
    FROM mention_price_panel
    UNION ALL
    SELECT 'lag_analysis', count(*) FILTER (is_mention_spike), count(*) FILTER (mention_count >= 5) FROM lag_analysis
    UNION ALL
    SELECT 'anomaly_detection', count(*) FILTER (is_mention_spike), count(*) FILTER (mention_count >= 5)
    FROM anomaly_detection
    UNION ALL
    SELECT
        'ticker_scorecard', coalesce(sum(total_spikes), 0), (SELECT count(*) FROM lag_analysis WHERE mention_count >= 5)
    FROM ticker_scorecard
) AS flagged(model, spikes, from_five) USING (model)
