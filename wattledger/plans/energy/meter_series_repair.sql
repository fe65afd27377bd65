WITH measured AS (
    SELECT meter_id, day, sum(kwh) AS kwh FROM readings
    WHERE day IS NOT NULL AND kwh IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT meter_id, day, min(site) AS site FROM readings
    WHERE day IS NOT NULL AND site IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT meter_id, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day
    FROM measured
    GROUP BY meter_id
)
SELECT d.meter_id, d.day, s.site,
    a.kwh + coalesce((b.kwh - a.kwh) * (d.day - a.day) / nullif(b.day - a.day, 0), 0) AS kwh,
    greatest(b.day - a.day - 1, 0)::INT AS gap_days
FROM days d
ASOF JOIN measured a ON d.meter_id = a.meter_id AND d.day >= a.day
ASOF JOIN measured b ON d.meter_id = b.meter_id AND d.day <= b.day
ASOF LEFT JOIN sites s ON d.meter_id = s.meter_id AND d.day >= s.day
