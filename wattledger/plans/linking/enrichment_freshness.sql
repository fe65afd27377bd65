SELECT current_date AS as_of,
    date_trunc('month', current_date)::DATE AS as_of_month,
    count(*) > 0 AS has_current_month_data,
    count(*) = 0 AS is_stale,
    CASE WHEN is_stale THEN 'The data is stale: no records were found for the current month.'
        || ' Fetch the latest benchmark and upload it as a folder named energy_score_data_MM_YY.'
    END AS message
FROM usage JOIN snapshot ON aie_name = model_name
WHERE month = date_trunc('month', current_date)
