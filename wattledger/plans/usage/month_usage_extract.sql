SELECT usage_id, date, model, user_id, team, site, requests, tokens, exported_at
FROM usage
WHERE month = DATE '2026-01-01'
