SELECT site, day,
    if(count(DISTINCT side) = 2, 'both', min(side)) AS presence,
    sum(wh) / 1000 AS estimated_kwh,
    sum(kwh) AS metered_kwh,
    estimated_kwh / nullif(metered_kwh, 0) AS explained_share
FROM (
    SELECT 'usage_only' AS side, site, day, wh FROM current_usage
    UNION ALL BY NAME
    SELECT 'meter_only' AS side, site, day, kwh FROM readings
)
WHERE site IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
