SELECT (3 - bit_count(grouping(month, task, aie_name)))::INT AS level, month, task, aie_name,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    coalesce(sum(usable_requests), 0)::BIGINT AS requests, sum(wh) AS wh
FROM current_usage
GROUP BY ROLLUP (month, task, aie_name)
HAVING count(*) > 0
