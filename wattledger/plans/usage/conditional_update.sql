SELECT *,
    CASE WHEN task = 'Text_Generation' THEN 'generative'
        WHEN site = 'rented-cloud' THEN 'external' END AS review
FROM (
    SELECT usage_id, model, site, if(task = 'text_generation', 'Text_Generation', task) AS task
    FROM usage_log
)
