SELECT edited.model, edited.task, edited.hf_url,
    CASE WHEN original.model IS NULL THEN 'added'
        WHEN edited.task IS NOT DISTINCT FROM original.task
            AND edited.hf_url IS NOT DISTINCT FROM original.hf_url THEN 'unchanged'
        ELSE 'changed' END AS status,
    (SELECT count(*) FROM rule_edits WHERE rule_edits.model = edited.model) AS n_edits
FROM edited_rules edited
LEFT JOIN alias_rules original ON edited.model = original.model
