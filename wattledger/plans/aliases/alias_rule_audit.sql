WITH matches AS (
    SELECT r.*, score_id, ends_with(hf_url, '/' || s.model) AS right_company,
        score_type = translate(task, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS right_task
    FROM rules r LEFT JOIN snapshot s ON aie_name = model_name
)
SELECT model, aie_name, count(score_id) AS n_scores,
    CASE WHEN hf_url IS NULL THEN 'no_url'
        WHEN count(score_id) = 0 THEN 'no_score'
        WHEN NOT bool_or(right_company) THEN 'other_company'
        WHEN task IS NULL THEN 'no_task'
        WHEN NOT bool_or(right_company AND right_task) THEN 'other_task'
        ELSE 'ok' END AS status,
    (SELECT count(*) FROM usage WHERE usage.model = matches.model) AS n_usage_rows,
    (SELECT max(day) FROM usage WHERE usage.model = matches.model) AS last_day
FROM matches
GROUP BY model, aie_name, hf_url, task
