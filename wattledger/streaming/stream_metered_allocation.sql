WITH used AS (
    SELECT site, day, team, sum(requests)::BIGINT AS requests
    FROM (SELECT DISTINCT usage_id, exported_at, site, day, team, requests FROM usage)
    WHERE site IS NOT NULL AND day IS NOT NULL AND requests > 0
    GROUP BY 1, 2, 3
)
SELECT site, day, team, requests, site_kwh,
    site_kwh * requests / sum(requests) OVER (PARTITION BY site, day) AS allocated_kwh
FROM used
LEFT JOIN (SELECT site, day, sum(kwh) AS site_kwh FROM readings GROUP BY 1, 2) USING (site, day)
