-- Mention days paired with their bars.
-- uses: mention_price_panel
SELECT * EXCLUDE (is_mention_spike, divergence_signal) FROM mention_price_panel
