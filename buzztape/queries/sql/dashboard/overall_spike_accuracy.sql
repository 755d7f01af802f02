-- The share of spikes that a large move followed.
-- uses: lag_analysis
SELECT
    count(*) FILTER (is_mention_spike) AS total_spikes,
    count(*) FILTER (spike_prediction_result = 'PREDICTIVE') AS predictive_spikes,
    count(*) FILTER (spike_prediction_result = 'NOT_PREDICTIVE') AS non_predictive_spikes,
    total_spikes - predictive_spikes - non_predictive_spikes AS unjudged_spikes,
    (20000 * predictive_spikes // nullif(total_spikes, 0) + 1) // 2 / 100 AS spike_accuracy_pct,
    (20000 * predictive_spikes // nullif(total_spikes - unjudged_spikes, 0) + 1) // 2 / 100 AS judged_accuracy_pct
FROM lag_analysis
