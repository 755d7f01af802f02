-- The same-day moves of the scorecard.
-- uses: ticker_scorecard
SELECT ticker, avg_daily_return_pct, best_day_return_pct, worst_day_return_pct, total_big_moves, total_huge_moves
FROM ticker_scorecard
