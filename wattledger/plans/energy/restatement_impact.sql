WITH first_usage AS (
    SELECT * FROM usage QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY exported_at) = 1
)
SELECT month,
    count(*) FILTER (is_first) AS first_records,
    count(*) FILTER (NOT is_first) AS current_records,
    coalesce(sum(wh) FILTER (is_first), 0) AS first_wh,
    coalesce(sum(wh) FILTER (NOT is_first), 0) AS current_wh,
    current_wh / nullif(first_wh, 0) AS revision_factor
FROM (
    SELECT true AS is_first, month, wh FROM first_usage
    UNION ALL
    SELECT false, month, wh FROM current_usage
)
GROUP BY 1
