SELECT *,
    count(*) OVER record AS n_rows,
    count(DISTINCT exported_at) OVER record AS n_versions,
    first_value(requests) OVER (record ORDER BY exported_at) AS first_requests
FROM usage_log
WINDOW record AS (PARTITION BY usage_id)
QUALIFY row_number() OVER (record ORDER BY exported_at DESC) = 1
