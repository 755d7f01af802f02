-- Signals on small, heavily shorted stocks.
-- uses: reported_days
SELECT
    ticker, post_date, mention_count, anomaly_level, return_3d_pct, report_id, market_cap, float_shares,
    100 * short_shares::DOUBLE / float_shares AS short_interest_pct
FROM reported_days
WHERE passes AND (is_mention_spike OR anomaly_level <> 'NORMAL')
