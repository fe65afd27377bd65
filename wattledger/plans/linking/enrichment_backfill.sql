WITH in_force AS (
    SELECT *, (SELECT max(snapshot_month) FROM scores WHERE snapshot_month <= day) AS snapshot_month
    FROM usage
)
SELECT usage_id, day, u.model, requests, task, aie_name, u.snapshot_month, score_id, score_type,
    score
FROM in_force u
LEFT JOIN scores s ON u.snapshot_month = s.snapshot_month AND aie_name = model_name
