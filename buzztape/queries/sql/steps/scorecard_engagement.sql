-- The engagement section of the scorecard.
-- uses: ticker_scorecard
SELECT ticker, avg_post_score, total_comments, total_high_engagement_posts FROM ticker_scorecard
