WITH RECURSIVE links AS (
    SELECT model AS a, base_model AS b FROM model_cards
    UNION SELECT base_model, model FROM model_cards
),
-- A model's name spreads to its greater relatives, so a family's smallest name reaches them all.
spread AS (
    SELECT a AS member, a AS origin FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM spread JOIN links ON member = a WHERE b > origin
),
members AS (
    SELECT member, min(origin) AS family FROM spread GROUP BY 1
),
pointers AS (
    SELECT regexp_extract(rules.hf_url, '[^/]*/[^/]*$') AS member,
        count(DISTINCT model) AS n_rules, sum(usable_requests) AS requests
    FROM rules LEFT JOIN usage USING (model)
    WHERE rules.hf_url LIKE '%/%'
    GROUP BY 1
)
SELECT family, count(*) AS n_models,
    count(*) FILTER (member IN (SELECT model FROM snapshot WHERE usable)) AS n_scored,
    coalesce(sum(n_rules), 0)::BIGINT AS n_rules,
    coalesce(sum(requests), 0)::BIGINT AS requests
FROM members LEFT JOIN pointers USING (member)
GROUP BY 1
