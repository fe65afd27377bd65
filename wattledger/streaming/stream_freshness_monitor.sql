WITH deliveries AS (
    SELECT site, exported_at::DATE AS export_day, count(*) AS n_rows,
        count(*) - count(day) AS n_undated
    FROM usage
    GROUP BY 1, 2
),
known AS (
    SELECT site, day, month, min(exported_at::DATE) AS since FROM usage GROUP BY 1, 2, 3
)
SELECT d.site, export_day, n_rows, n_undated,
    count(*) FILTER (month = date_trunc('month', export_day)) = 0 AS is_stale,
    max(day) FILTER (day <= export_day) AS latest_day
FROM deliveries d
JOIN known k ON d.site IS NOT DISTINCT FROM k.site AND since <= export_day
GROUP BY 1, 2, 3, 4
