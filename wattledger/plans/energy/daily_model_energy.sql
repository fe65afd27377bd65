SELECT day, model, aie_name, count(*) AS n_rows,
    coalesce(sum(usable_requests), 0)::BIGINT AS requests, rate, sum(wh) AS wh
FROM current_usage
GROUP BY ALL
