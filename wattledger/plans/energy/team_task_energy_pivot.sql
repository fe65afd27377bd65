SELECT month, team,
    coalesce(sum(wh) FILTER (task = 'Text_Generation'), 0) AS text_generation_wh,
    coalesce(sum(wh) FILTER (task = 'Reasoning'), 0) AS reasoning_wh,
    coalesce(sum(wh) FILTER (task = 'Automatic_Speech_Recognition'), 0) AS speech_wh,
    coalesce(sum(wh) FILTER (task = 'Sentence_Similarity'), 0) AS similarity_wh,
    coalesce(sum(wh) FILTER (coalesce(task, '') NOT IN (
        'Text_Generation', 'Reasoning', 'Automatic_Speech_Recognition', 'Sentence_Similarity'
    )), 0) AS other_wh,
    coalesce(sum(wh), 0) AS total_wh,
    coalesce(sum(usable_requests) FILTER (rate IS NULL), 0)::BIGINT AS unscored_requests
FROM current_usage
WHERE month IS NOT NULL
GROUP BY 1, 2
