WITH demand AS (
    SELECT aie_name, count(*) AS usage_rows, coalesce(sum(usable_requests), 0)::BIGINT AS requests
    FROM usage
    GROUP BY 1
)
SELECT aie_name, usage_rows, requests,
    count(score_id) AS score_rows,
    count(DISTINCT score_type) AS n_types,
    count(DISTINCT company) AS n_companies,
    usage_rows * greatest(1, score_rows) AS joined_rows,
    requests * (greatest(1, score_rows) - 1) AS excess_requests
FROM demand
LEFT JOIN (SELECT * FROM snapshot WHERE NOT several_slashes) ON aie_name IS NOT DISTINCT
FROM model_name
GROUP BY 1, 2, 3
