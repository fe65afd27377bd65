SELECT as_of,
    date_trunc('month', as_of)::DATE AS as_of_month,
    found AS has_current_month_data,
    NOT found AS is_stale,
    CASE WHEN NOT found THEN 'The data is stale: no records were found for the current month.'
        || ' Fetch the latest benchmark and upload it as a folder named energy_score_data_MM_YY.'
    END AS message
FROM (
    SELECT as_of, EXISTS (SELECT 1 FROM usage WHERE month = date_trunc('month', as_of)) AS found
    FROM (VALUES (DATE '2025-12-01'), (DATE '2026-01-15'), (DATE '2026-02-15')) checks(as_of)
)
