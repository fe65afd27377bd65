SELECT model,
    model IN (SELECT model FROM alias_rules) AS has_rule,
    max(day) FILTER (day <= DATE '2026-01-15') AS last_day,
    (DATE '2026-01-15' - last_day)::INT AS days_idle,
    count(*) FILTER (month = DATE '2026-01-01') = 0 AS is_stale
FROM (SELECT model, day, month FROM usage UNION ALL SELECT model, NULL, NULL FROM alias_rules)
WHERE model IS NOT NULL
GROUP BY model
