-- Signal days with the short report that was known on each.
-- uses: signal_days
SELECT DISTINCT ON (days.ticker, post_date)
    days.*, report_id, market_cap, float_shares, short_shares,
    market_cap < 5000000000 AND float_shares BETWEEN 1 AND 49999999
        AND 100 * short_shares::HUGEINT > 15 * float_shares::HUGEINT AS passes
FROM signal_days AS days
LEFT JOIN short_reports ON short_reports.ticker = days.ticker AND published_on <= post_date
ORDER BY days.ticker, post_date, settled_on DESC, published_on DESC, report_id DESC
