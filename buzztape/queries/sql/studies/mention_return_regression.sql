-- The two-predictor fit as a chain of simple regressions on residuals.
-- uses: signal_days
WITH points AS (
    SELECT ticker, ln(mention_count) AS talk, abs(daily_return_pct) AS move, abs(return_3d_pct) AS size
    FROM signal_days
    WHERE daily_return_pct IS NOT NULL AND return_3d_pct IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ticker) >= 10
),
separated AS (
    SELECT
        *,
        talk - regr_slope(talk, move) OVER own * move AS own_talk,
        move - regr_slope(move, talk) OVER own * talk AS own_move
    FROM points
    WINDOW own AS (PARTITION BY ticker)
    QUALIFY min(talk) OVER own < max(talk) OVER own AND min(move) OVER own < max(move) OVER own
        AND regr_r2(talk, move) OVER own < 1 - 1e-12
),
slopes AS (
    SELECT ticker, regr_slope(size, own_talk) AS mention_coef, regr_slope(size, own_move) AS move_coef
    FROM separated
    GROUP BY ticker
)
SELECT
    ticker, count(*) AS fitted_days, mean(size - mention_coef * talk - move_coef * move) AS intercept,
    mention_coef, move_coef,
    CASE WHEN min(size) < max(size)
        THEN 1 - var_pop(size - mention_coef * talk - move_coef * move) / var_pop(size)
    END AS r_squared
FROM points LEFT JOIN slopes USING (ticker)
GROUP BY ticker, mention_coef, move_coef
