WITH aliases AS (
    SELECT DISTINCT model, lower(regexp_replace(model, '[^A-Za-z0-9]', '', 'g')) AS squeezed
    FROM usage
    WHERE model IS NOT NULL AND NOT has_rule
),
names AS (
    SELECT DISTINCT model, lower(regexp_replace(model_name, '[^A-Za-z0-9]', '', 'g')) AS squeezed
    FROM snapshot
    WHERE length(squeezed) >= 5
)
SELECT a.model,
    first(n.model ORDER BY length(n.squeezed) DESC, n.model) AS suggested_model,
    max(length(n.squeezed))::INT AS matched_length,
    count(n.model) AS n_candidates
FROM aliases a LEFT JOIN names n ON contains(a.squeezed, n.squeezed)
GROUP BY 1
