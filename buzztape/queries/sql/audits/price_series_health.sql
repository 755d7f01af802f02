-- Gaps, repeats and impossible bars per series.
-- uses: latest_prices
WITH series AS (
    SELECT
        ticker, count(*) AS bars, min(price_date) AS first_date, max(price_date) AS last_date,
        count(*) - count(session_date) AS off_calendar_bars,
        count(*) FILTER (versions > 1) AS repeated_days,
        count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close OR volume < 0)
            AS impossible_bars
    FROM latest_prices LEFT JOIN trading_days ON session_date = price_date
    GROUP BY ticker
),
missing AS (
    SELECT series.ticker, session_no - row_number() OVER (PARTITION BY series.ticker ORDER BY session_no) AS gap
    FROM series
    JOIN (SELECT *, row_number() OVER (ORDER BY session_date) AS session_no FROM trading_days)
        ON session_date BETWEEN first_date AND last_date
    ANTI JOIN latest_prices ON latest_prices.ticker = series.ticker AND price_date = session_date
),
gaps AS (
    SELECT ticker, sum(sessions)::BIGINT AS total, max(sessions) AS longest
    FROM (SELECT ticker, gap, count(*) AS sessions FROM missing GROUP BY ALL)
    GROUP BY ticker
)
SELECT
    ticker, bars, first_date, last_date, coalesce(total, 0) AS missing_sessions,
    coalesce(longest, 0) AS longest_gap, off_calendar_bars, repeated_days, impossible_bars
FROM series LEFT JOIN gaps USING (ticker)
