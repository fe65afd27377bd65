SELECT score_id, model, company, model_name,
    CASE WHEN model IS NULL THEN 'missing'
        WHEN model NOT LIKE '%/%' THEN 'no_slash'
        WHEN several_slashes THEN 'several_slashes'
        WHEN model LIKE '/%' OR model LIKE '%/' THEN 'empty_side'
        ELSE 'ok' END AS status,
    (
        SELECT count(DISTINCT company) FROM scores other
        WHERE other.snapshot_month = s.snapshot_month AND other.model_name = s.model_name
    ) AS n_companies
FROM scores s
