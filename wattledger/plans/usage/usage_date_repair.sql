WITH shaped AS (
    SELECT usage_id, usage_date, trim(usage_date, ' ') AS text,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN 'iso'
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN 'day_first'
            WHEN regexp_full_match(text, '\d{4}/\d\d/\d\d') THEN 'year_first' END AS shape,
        CASE shape WHEN 'iso' THEN text
            WHEN 'day_first' THEN text[7:10] || '-' || text[4:5] || '-' || text[1:2]
            WHEN 'year_first' THEN replace(text, '/', '-') END AS iso,
        CASE WHEN iso >= '0001' THEN try_cast(iso AS TIMESTAMP) END AS date
    FROM usage_log
)
SELECT usage_id, usage_date,
    CASE WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN date IS NULL THEN 'unreadable'
        ELSE shape END AS date_form,
    date, year(date)::INT AS year, month(date)::INT AS month_number
FROM shaped
