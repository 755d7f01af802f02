-- Spike trades taken one after another.
-- uses: daily_counts numbered_bars
WITH RECURSIVE candidates AS (
    SELECT
        bought.ticker, bought.price_date AS entry_date, sold.price_date AS exit_date,
        bought.close AS entry_close, sold.close AS exit_close
    FROM daily_counts
    JOIN numbered_bars AS bought ON bought.ticker = daily_counts.ticker AND bought.price_date = post_date
    JOIN numbered_bars AS sold ON sold.ticker = bought.ticker AND sold.bar_no = bought.bar_no + 3
    WHERE mention_count >= 10
),
taken AS (
    SELECT ticker, 1 AS trade_no, min(entry_date) AS entry_date FROM candidates GROUP BY ticker
    UNION ALL
    SELECT taken.ticker, trade_no + 1, min(later.entry_date)
    FROM taken
    JOIN candidates AS held USING (ticker, entry_date)
    JOIN candidates AS later ON later.ticker = taken.ticker AND later.entry_date > held.exit_date
    GROUP BY taken.ticker, trade_no
),
curve AS (
    SELECT *, product(exit_close / entry_close) OVER (PARTITION BY ticker ORDER BY trade_no) AS equity
    FROM taken JOIN candidates USING (ticker, entry_date)
)
SELECT
    *,
    greatest(1, max(equity) OVER (PARTITION BY ticker ORDER BY trade_no)) AS peak_equity,
    equity / peak_equity AS share_of_peak
FROM curve
