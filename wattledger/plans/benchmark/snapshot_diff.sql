WITH listed AS (
    SELECT * FROM scores
    WHERE model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_month, score_type, model
        ORDER BY score_id DESC) = 1
)
SELECT score_type, model,
    CASE WHEN o.score_id IS NULL THEN 'added'
        WHEN n.score_id IS NULL THEN 'removed'
        WHEN o.score IS DISTINCT FROM n.score THEN 'rescored' END AS change,
    o.score AS old_score,
    n.score AS new_score,
    (
        SELECT coalesce(sum(usable_requests), 0)::BIGINT FROM usage
        WHERE aie_name = coalesce(o.model_name, n.model_name)
    ) AS requests
FROM (SELECT * FROM listed WHERE snapshot_month = DATE '2026-01-01') o
FULL JOIN (SELECT * FROM listed WHERE snapshot_month = DATE '2026-02-01') n
    USING (score_type, model)
WHERE change IS NOT NULL
