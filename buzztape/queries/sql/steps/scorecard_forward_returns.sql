-- The later moves of the scorecard.
-- uses: ticker_scorecard
SELECT
    ticker, avg_return_1d_after_mention, avg_return_3d_after_mention, avg_return_5d_after_mention,
    avg_return_10d_after_mention
FROM ticker_scorecard
