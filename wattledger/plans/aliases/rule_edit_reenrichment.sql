SELECT *,
    (SELECT count(*) FROM snapshot WHERE model_name = old_aie_name) AS old_matches,
    (SELECT count(*) FROM snapshot WHERE model_name = new_aie_name) AS new_matches
FROM (
    SELECT usage_id, exported_at, u.model,
        u.task AS old_task, coalesce(r.task, own_task) AS new_task,
        aie_name AS old_aie_name, string_split(r.hf_url, '/')[-1] AS new_aie_name
    FROM usage u LEFT JOIN edited_rules r ON u.model = r.model
)
WHERE old_task IS DISTINCT FROM new_task OR old_aie_name IS DISTINCT FROM new_aie_name
