WITH daily AS (
    SELECT model, day, coalesce(sum(usable_requests), 0)::BIGINT AS requests
    FROM current_usage
    GROUP BY 1, 2
)
SELECT d.model, d.day, d.requests,
    (sum(p.requests) FILTER (p.day >= d.day - 6))::BIGINT AS week_requests,
    coalesce(sum(p.requests) FILTER (p.day < d.day), 0)::BIGINT AS prior_requests,
    count(*) FILTER (p.day < d.day) AS prior_days,
    prior_days >= 14 AND d.requests::HUGEINT * prior_days > 5 * prior_requests::HUGEINT AS is_spike
FROM daily d
JOIN daily p ON d.model = p.model AND p.day BETWEEN d.day - 28 AND d.day
GROUP BY 1, 2, 3
