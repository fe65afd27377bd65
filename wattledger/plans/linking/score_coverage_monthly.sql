SELECT *, requests / nullif(sum(requests) OVER (PARTITION BY month), 0) AS request_share
FROM (
    SELECT month,
        CASE WHEN model IS NULL THEN 'no_alias'
            WHEN NOT has_rule THEN 'no_rule'
            WHEN hf_url IS NULL THEN 'no_url'
            WHEN rate IS NULL THEN 'no_score'
            ELSE 'scored' END AS status,
        count(*) AS n_rows,
        count(DISTINCT model) AS n_aliases,
        coalesce(sum(usable_requests), 0)::BIGINT AS requests
    FROM current_usage
    GROUP BY 1, 2
)
