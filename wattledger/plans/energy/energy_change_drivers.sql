WITH monthly AS (
    SELECT month, aie_name, sum(usable_requests) AS n FROM current_usage GROUP BY 1, 2
),
month_rates AS (
    SELECT month, model_name AS aie_name, avg(score) AS rate
    FROM (
        SELECT DISTINCT month,
            (SELECT max(snapshot_month) FROM scores WHERE snapshot_month <= month) AS edition
        FROM monthly
    )
    JOIN scores ON snapshot_month = edition AND usable
    GROUP BY 1, 2
),
rated AS (
    SELECT month, aie_name, rate, coalesce(n, 0) AS n
    FROM month_rates LEFT JOIN monthly USING (month, aie_name)
)
SELECT later.month,
    sum(later.n)::BIGINT AS requests,
    sum(earlier.n)::BIGINT AS previous_requests,
    sum(later.n * later.rate / 1000) AS wh,
    sum(earlier.n * earlier.rate / 1000) AS previous_wh,
    requests / previous_requests AS volume_factor,
    sum(later.n * earlier.rate / 1000) / previous_wh / volume_factor AS mix_factor,
    wh / sum(later.n * earlier.rate / 1000) AS score_factor
FROM rated earlier
JOIN rated later
    ON earlier.aie_name = later.aie_name AND later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY 1
HAVING requests > 0 AND previous_requests > 0
