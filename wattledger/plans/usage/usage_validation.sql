SELECT usage_id, exported_at, usage_date, model, requests, tokens,
    [
        reason FOR reason IN [
            CASE WHEN coalesce(model, '') = '' THEN 'no_model' END,
            CASE WHEN day IS NULL THEN 'bad_date' END,
            CASE WHEN day > exported_at::DATE THEN 'future_date' END,
            CASE WHEN usable_requests IS NULL THEN 'bad_requests' END,
            CASE WHEN tokens < 0 THEN 'bad_tokens' END
        ] IF reason IS NOT NULL
    ] AS reasons
FROM usage
WHERE len(reasons) > 0
