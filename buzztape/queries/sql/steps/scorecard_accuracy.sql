-- The spike accuracy section of the scorecard.
-- uses: ticker_scorecard
SELECT ticker, predictive_spikes, non_predictive_spikes, spike_accuracy_pct FROM ticker_scorecard
