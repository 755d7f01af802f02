-- The verdict on each mention day.
-- uses: lag_analysis
SELECT ticker, post_date, is_mention_spike, return_3d_pct, spike_prediction_result FROM lag_analysis
