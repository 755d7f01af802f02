-- The divergence signal of each mention day.
-- uses: mention_price_panel
SELECT ticker, post_date, mention_count, daily_return_pct, divergence_signal FROM mention_price_panel
