SELECT model, site, day + 1 AS gap_start, next_day - 1 AS gap_end,
    (next_day - day - 1)::INT AS n_days
FROM (
    SELECT model, site, day, lead(day) OVER (PARTITION BY model, site ORDER BY day) AS next_day
    FROM usage
    WHERE model IS NOT NULL AND site IS NOT NULL AND day IS NOT NULL
)
WHERE n_days >= 3
