WITH RECURSIVE scored AS (
    SELECT model AS source_model, avg(score) AS score FROM snapshot WHERE usable GROUP BY 1
),
walk AS (
    SELECT model, model AS source_model, [model] AS path FROM model_cards
    UNION ALL
    SELECT walk.model, card.base_model, list_append(path, card.base_model)
    FROM walk JOIN model_cards card ON walk.source_model = card.model
    WHERE NOT list_contains(path, card.base_model)
        AND NOT EXISTS (SELECT 1 FROM scored WHERE scored.source_model = walk.source_model)
)
SELECT model, source_model, (len(path) - 1)::INT AS n_links, score
FROM model_cards
LEFT JOIN (SELECT * FROM walk JOIN scored USING (source_model)) USING (model)
