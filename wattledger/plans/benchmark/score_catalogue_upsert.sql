SELECT score_type, model, score, stars,
    min(snapshot_month) OVER (PARTITION BY score_type, model) AS first_month,
    snapshot_month AS last_month,
    snapshot_month = (SELECT max(snapshot_month) FROM model_scores) AS is_listed
FROM model_scores
WHERE model IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY score_type, model
    ORDER BY snapshot_month DESC, score_id DESC) = 1
