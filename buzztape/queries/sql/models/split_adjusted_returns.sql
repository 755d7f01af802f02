-- As-traded closes adjusted for the splits and dividends after them, and the returns between those.
WITH closes AS (
    SELECT DISTINCT ON (ticker, price_date) ticker, price_date, close
    FROM traded_prices
    WHERE ticker IS NOT NULL AND price_date IS NOT NULL AND close > 0 AND isfinite(close)
    ORDER BY ticker, price_date, ingested_at DESC, close DESC
),
actions AS (SELECT DISTINCT ON (ticker, ex_date) * FROM corporate_actions ORDER BY ticker, ex_date, action_id DESC),
factors AS (
    SELECT
        ticker, ex_date, arg_max(close, price_date) FILTER (price_date < ex_date) AS previous,
        (1 - if(dividend > 0 AND dividend < previous, dividend / previous, 0))
            / if(split_ratio > 0 AND isfinite(split_ratio), split_ratio, 1) AS factor
    FROM actions
    JOIN closes USING (ticker)
    GROUP BY ticker, ex_date, split_ratio, dividend
    HAVING ex_date <= max(price_date)
),
adjusted AS (
    SELECT
        closes.ticker, price_date, close, coalesce(product(factor ORDER BY ex_date DESC), 1) AS adjustment_factor,
        close * adjustment_factor AS adj_close
    FROM closes
    LEFT JOIN factors ON factors.ticker = closes.ticker AND ex_date > price_date
    GROUP BY closes.ticker, price_date, close
),
followed AS (
    SELECT
        *, list(adj_close) OVER (series ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS later
    FROM adjusted
    WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
)
SELECT
    ticker, price_date, close, adjustment_factor, adj_close,
    gains[1] AS return_1d_pct, gains[3] AS return_3d_pct, gains[5] AS return_5d_pct, gains[10] AS return_10d_pct
FROM (
    SELECT
        *,
        [sign(c - adj_close) * floor(abs(c - adj_close) / adj_close * 1e6 + 0.5 + 1e-9) / 1e4 + 0.0
         FOR c IN later] AS gains
    FROM followed
)
