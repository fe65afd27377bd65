WITH entries AS (
    SELECT model, model_name AS aie_name, score_type, score, params_b
    FROM snapshot JOIN model_cards USING (model)
    WHERE usable AND isfinite(params_b) AND params_b > 0
),
in_use AS (
    SELECT *
    FROM (
        SELECT aie_name, lower_task AS score_type,
            coalesce(sum(usable_requests), 0)::BIGINT AS requests
        FROM current_usage
        GROUP BY 1, 2
    )
    JOIN entries USING (aie_name, score_type)
    QUALIFY row_number() OVER (PARTITION BY aie_name, score_type ORDER BY score, model) = 1
)
SELECT u.aie_name, u.score_type, requests, u.model AS current_model, e.model AS greener_model,
    requests * u.score / 1000 AS current_wh,
        requests * coalesce(e.score, u.score) / 1000 AS greener_wh
FROM in_use u
LEFT JOIN entries e
    ON e.score_type = u.score_type AND e.params_b >= u.params_b AND e.score < u.score
QUALIFY row_number() OVER (PARTITION BY u.aie_name, u.score_type ORDER BY e.score, e.model) = 1
