SELECT model, min(exported_at) AS first_exported_at,
    first(usage_id ORDER BY exported_at, usage_id) AS first_usage_id,
    max(exported_at) AS last_exported_at
FROM usage
WHERE model IS NOT NULL AND NOT has_rule
GROUP BY 1
