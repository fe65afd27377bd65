WITH marked AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY meter_id
        ORDER BY read_at) + INTERVAL 36 HOUR AS resumed
    FROM readings
    WHERE read_at IS NOT NULL
)
SELECT meter_id, min(read_at) AS first_at, max(read_at) AS last_at, count(*) AS n_readings,
    coalesce(sum(kwh), 0) AS kwh
FROM (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY meter_id ORDER BY read_at) AS stretch
    FROM marked)
GROUP BY meter_id, stretch
