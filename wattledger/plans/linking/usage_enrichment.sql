SELECT usage_id, date, u.model AS model_x, user_id, team, site, requests, tokens, task,
    u.note AS note_x, exported_at, hf_url, aie_name, score_id, score_type, s.model AS model_y,
    score, stars, s.note AS note_y, company, model_name
FROM usage u
LEFT JOIN (SELECT * FROM snapshot WHERE NOT several_slashes) s
    ON aie_name IS NOT DISTINCT FROM model_name
