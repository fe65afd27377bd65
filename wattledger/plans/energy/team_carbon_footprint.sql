WITH measured AS (
    SELECT site, day, avg(intensity) AS intensity FROM readings
    WHERE intensity IS NOT NULL GROUP BY 1, 2
),
located AS (
    SELECT month, team, wh,
        (
            SELECT arg_max(intensity, m.day) FROM measured m
            WHERE m.site = u.site AND m.day BETWEEN u.day - 7 AND u.day
        ) AS intensity
    FROM current_usage u
    WHERE day IS NOT NULL
)
SELECT month, team,
    coalesce(sum(wh), 0) AS wh,
    coalesce(sum(wh) FILTER (intensity IS NOT NULL), 0) AS covered_wh,
    coalesce(sum(wh * intensity / 1000), 0) AS co2_g
FROM located
GROUP BY 1, 2
