WITH trigrams AS (
    SELECT side, text,
        list_distinct([squeezed[i:i + 2] FOR i IN range(1, length(squeezed) - 1)]) AS grams
    FROM (
        SELECT *, lower(regexp_replace(text, '[^A-Za-z0-9]', '', 'g')) AS squeezed
        FROM (
            SELECT 'alias' AS side, model AS text FROM usage WHERE NOT has_rule
            UNION SELECT 'name', model_name FROM snapshot
        )
    )
),
single AS (
    SELECT side, text, len(grams) AS size, unnest(grams) AS gram FROM trigrams
)
SELECT a.text AS model, n.text AS model_name, count(*) / (a.size + n.size - count(*)) AS similarity
FROM single a JOIN single n ON a.gram = n.gram AND a.side = 'alias' AND n.side = 'name'
GROUP BY a.text, n.text, a.size, n.size
HAVING similarity >= 0.6
