-- One row per signal day and horizon with a return.
-- uses: signal_days
SELECT *
FROM (
    SELECT
        *,
        unnest([1, 3, 5, 10]) AS horizon_days,
        unnest([return_1d_pct, return_3d_pct, return_5d_pct, return_10d_pct]) AS gain
    FROM signal_days
)
WHERE gain IS NOT NULL
