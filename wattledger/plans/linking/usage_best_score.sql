SELECT usage_id, u.model, requests, task, aie_name, score_id, score_type, score,
    CASE WHEN score_id IS NOT NULL THEN score_type IS NOT DISTINCT FROM lower_task END AS same_task,
    ends_with(hf_url, '/' || s.model) AS same_company,
    count(score_id) OVER (PARTITION BY usage_row) AS n_candidates
FROM (SELECT *, row_number() OVER () AS usage_row FROM usage) u
LEFT JOIN (SELECT * FROM snapshot WHERE usable) s ON aie_name = model_name
QUALIFY row_number() OVER (
    PARTITION BY usage_row ORDER BY same_task DESC, same_company DESC, score_id DESC
) = 1
