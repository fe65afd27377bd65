SELECT snapshot_month, score_type, model, score,
    rank() OVER (board ORDER BY score) AS place,
    count(*) OVER board AS n_models,
    score / min(score) OVER board AS times_best,
    EXISTS (SELECT 1 FROM rules WHERE aie_name = model_name) AS is_deployed
FROM (
    SELECT snapshot_month, score_type, model, model_name, min(score) AS score
    FROM scores
    WHERE usable AND model_name IS NOT NULL
    GROUP BY ALL
)
WINDOW board AS (PARTITION BY snapshot_month, score_type)
