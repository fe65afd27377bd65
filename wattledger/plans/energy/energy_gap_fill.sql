SELECT month,
    CASE WHEN rate IS NOT NULL THEN 'model' WHEN typical IS NOT NULL
        THEN 'task' ELSE 'none' END AS basis,
    count(*) AS n_rows,
    coalesce(sum(usable_requests), 0)::BIGINT AS requests,
    sum(coalesce(usable_requests, 0) * coalesce(rate, typical) / 1000) AS wh
FROM current_usage
LEFT JOIN (SELECT score_type, median(score) AS typical FROM snapshot WHERE usable GROUP BY 1)
    ON lower_task = score_type
GROUP BY 1, 2
