SELECT score_type,
    min(snapshot_month) AS first_month,
    max(snapshot_month) AS latest_month,
    date_diff('month', latest_month, DATE '2026-02-15')::INT AS months_behind,
    months_behind > 0 AS is_stale,
    (date_diff('month', first_month, latest_month) + 1 - count(DISTINCT snapshot_month))::INT
        AS n_skipped,
    count(DISTINCT model) FILTER (snapshot_month = newest) AS n_models
FROM (
    SELECT *, max(snapshot_month) OVER (PARTITION BY score_type) AS newest
    FROM model_scores
    WHERE snapshot_month <= DATE '2026-02-15'
)
GROUP BY 1
