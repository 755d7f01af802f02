-- Mention days with their bars and signals.
-- uses: numbered_panel
SELECT * EXCLUDE (bar_no) FROM numbered_panel
