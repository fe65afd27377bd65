SELECT usage_id, month, nullif(usage_date, '') AS usage_date, nullif(model, '') AS model,
    nullif(team, '') AS team, requests, nullif(note, '') AS note, nullif(task, '') AS task,
    nullif(hf_url, '') AS hf_url, nullif(aie_name, '') AS aie_name
FROM usage
