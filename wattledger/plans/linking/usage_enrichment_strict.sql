SELECT usage_id, day, u.model, requests, task, aie_name, score_id, score_type, company, score
FROM usage u
LEFT JOIN snapshot ON aie_name = model_name
