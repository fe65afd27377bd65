WITH measured AS (
    SELECT site, day, avg(intensity) AS intensity FROM readings
    WHERE site IS NOT NULL AND intensity IS NOT NULL
    GROUP BY 1, 2
),
known AS (
    SELECT site, day + age::INT AS day, arg_min(intensity, age) AS intensity
    FROM (SELECT *, unnest(range(8)) AS age FROM measured)
    GROUP BY 1, 2
)
SELECT month, site,
    coalesce(sum(wh), 0) AS wh,
    coalesce(sum(wh * intensity / 1000), 0) AS co2_g,
    coalesce(sum(wh * (intensity - cleanest) / 1000), 0) AS avoidable_co2_g
FROM current_usage
JOIN known USING (site, day)
JOIN (SELECT day, min(intensity) AS cleanest FROM known GROUP BY 1) USING (day)
GROUP BY 1, 2
