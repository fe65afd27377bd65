SELECT *, provisional_wh / nullif(sum(provisional_wh) OVER (), 0) AS share
FROM (
    SELECT aie_name, count(*) AS n_rows, coalesce(sum(usable_requests), 0)::BIGINT AS requests,
        sum(coalesce(usable_requests, 0) * typical / 1000) AS provisional_wh
    FROM current_usage
    LEFT JOIN (SELECT score_type, median(score) AS typical FROM snapshot WHERE usable GROUP BY 1)
        ON lower_task = score_type
    WHERE aie_name IS NOT NULL AND rate IS NULL
    GROUP BY 1
)
