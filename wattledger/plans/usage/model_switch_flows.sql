WITH main AS (
    SELECT user_id, month, aie_name, any_value(rate) AS rate
    FROM usage
    WHERE aie_name IS NOT NULL AND requests > 0
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY user_id, month
        ORDER BY sum(requests) DESC, aie_name) = 1
)
SELECT later.month, earlier.aie_name AS from_name, later.aie_name AS to_name, count(*) AS n_users,
    any_value(earlier.rate) AS from_rate, any_value(later.rate) AS to_rate
FROM main earlier
JOIN main later
    ON earlier.user_id = later.user_id AND later.month = earlier.month + INTERVAL 1 MONTH
WHERE earlier.aie_name <> later.aie_name
GROUP BY 1, 2, 3
