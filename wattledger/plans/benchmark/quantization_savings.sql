WITH measured AS (
    SELECT model, base_model, params_b, weight_bits, score_type, avg(score) AS score
    FROM snapshot JOIN model_cards USING (model)
    WHERE usable AND isfinite(params_b) AND params_b > 0 AND weight_bits > 0
    GROUP BY ALL
)
SELECT m.score_type, base.weight_bits AS base_bits, m.weight_bits, count(*) AS n_models,
    geomean(m.score / base.score) AS energy_ratio
FROM measured m
JOIN measured base ON m.base_model = base.model AND m.score_type = base.score_type
WHERE m.params_b = base.params_b AND m.weight_bits < base.weight_bits
GROUP BY 1, 2, 3
