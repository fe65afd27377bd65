WITH earliest AS (
    SELECT month, site, (exported_at::DATE - day)::INT AS lag
    FROM usage
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY exported_at) = 1
)
SELECT month, site,
    count(*) AS n_records,
    count(*) FILTER (lag > 1) AS n_late,
    count(*) FILTER (lag < 0) AS n_early,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_lag,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM earliest
WHERE month IS NOT NULL
GROUP BY 1, 2
