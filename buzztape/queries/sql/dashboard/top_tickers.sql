-- The ten most mentioned tickers.
-- uses: ticker_scorecard
SELECT
    (row_number() OVER (ORDER BY total_mentions DESC, ticker))::INT AS place,
    ticker, total_mentions, peak_daily_mentions, total_spikes, spike_accuracy_pct
FROM ticker_scorecard
WHERE ticker IS NOT NULL
QUALIFY place <= 10
