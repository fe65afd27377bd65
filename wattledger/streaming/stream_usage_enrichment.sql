SELECT DISTINCT usage_id, exported_at, day, model, task, aie_name, requests, rate, wh FROM usage
