-- Big and huge same-day moves.
-- uses: price_movements
SELECT ticker, price_date, daily_return_pct, is_big_move, is_huge_move FROM price_movements
