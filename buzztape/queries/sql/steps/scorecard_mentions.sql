-- The attention section of the scorecard.
-- uses: ticker_scorecard
SELECT ticker, total_mentions, avg_daily_mentions, peak_daily_mentions, total_spikes FROM ticker_scorecard
