SELECT * FROM (
    SELECT user_id, model, sum(requests)::BIGINT AS requests,
        (sum(sum(requests)) OVER ())::BIGINT AS total_requests
    FROM usage_log
    WHERE user_id IS NOT NULL AND model IS NOT NULL AND requests > 0
    GROUP BY 1, 2
)
WHERE 1000 * requests::HUGEINT >= total_requests
