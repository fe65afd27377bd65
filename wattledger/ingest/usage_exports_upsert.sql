SELECT usage_id, usage_date, model, user_id, team, site, requests, tokens, note, version_at,
    file_path AS source_path
FROM (
    SELECT *, exported_at AS version_at FROM usage_log
    UNION ALL BY NAME
    SELECT *, uploaded_at AS version_at FROM export_records WHERE usage_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY usage_id
    ORDER BY version_at DESC, line_id DESC NULLS LAST) = 1
