WITH editions AS (
    SELECT snapshot_month, row_number() OVER timeline AS edition,
        lead(snapshot_month) OVER timeline AS next_month
    FROM (SELECT DISTINCT snapshot_month FROM model_scores)
    WINDOW timeline AS (ORDER BY snapshot_month)
),
listed AS (
    SELECT * FROM model_scores JOIN editions USING (snapshot_month)
    WHERE model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, score_type, model ORDER BY score_id DESC) = 1
),
runs AS (
    SELECT *, edition - row_number() OVER (PARTITION BY score_type, model, score ORDER BY edition)
        AS run
    FROM listed
)
SELECT score_type, model, min(snapshot_month) AS valid_from,
    last(next_month ORDER BY edition) AS valid_to, score, count(*) AS n_snapshots
FROM runs
GROUP BY score_type, model, score, run
