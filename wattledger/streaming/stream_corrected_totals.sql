SELECT month, model, count(*) AS n_records,
    coalesce(sum(usable_requests), 0)::BIGINT AS requests,
    coalesce(sum(tokens) FILTER (tokens >= 0), 0)::BIGINT AS tokens
FROM current_usage
GROUP BY 1, 2
