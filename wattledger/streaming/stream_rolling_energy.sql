SELECT day - back::INT AS window_start, site, count(*) AS n_rows,
    coalesce(sum(usable_requests), 0)::BIGINT AS requests, sum(wh) AS wh
FROM (SELECT *, unnest(range(7)) AS back FROM usage WHERE day IS NOT NULL)
GROUP BY 1, 2
