-- The divergence section of the scorecard.
-- uses: ticker_scorecard
SELECT ticker, bullish_divergences, bearish_divergences FROM ticker_scorecard
