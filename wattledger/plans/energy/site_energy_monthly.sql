SELECT site, date_trunc('month', day)::DATE AS month,
    count(*) AS n_readings,
    count(DISTINCT meter_id) AS n_meters,
    count(*) - count(kwh) AS n_unusable,
    coalesce(sum(kwh), 0) AS kwh,
    sum(kwh * renewable::INT) / nullif(sum(kwh) FILTER (renewable IS NOT NULL), 0)
        AS renewable_share,
    sum(kwh * intensity / 1000) AS co2_kg
FROM readings
GROUP BY 1, 2
