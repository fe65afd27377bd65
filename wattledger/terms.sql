-- The terms that the query specifications share.
WITH rules AS (
    SELECT *, string_split(hf_url, '/')[-1] AS aie_name FROM alias_rules
),
scores AS (
    SELECT *,
        CASE WHEN len(string_split(model, '/')) <= 2
            THEN string_split(model, '/')[1] END AS company,
        CASE WHEN len(string_split(model, '/')) = 2
            THEN string_split(model, '/')[2] END AS model_name,
        coalesce(model LIKE '%/%/%', false) AS several_slashes,
        coalesce(isfinite(score) AND score > 0, false) AS usable
    FROM model_scores
),
snapshot AS (
    SELECT * FROM scores WHERE snapshot_month = DATE '2026-02-01'
),
rates AS (
    SELECT model_name AS aie_name, avg(score) AS rate FROM snapshot WHERE usable GROUP BY 1
),
-- Every usage row with its calendar, its rule and its energy.
usage AS (
    SELECT u.* EXCLUDE (task),
        u.task AS own_task,
        coalesce(r.task, u.task) AS task,
        translate(coalesce(r.task, u.task), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz')
            AS lower_task,
        r.model IS NOT NULL AS has_rule,
        r.hf_url,
        r.aie_name,
        CASE WHEN regexp_full_match(usage_date,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND usage_date >= '0001' THEN try_cast(usage_date AS TIMESTAMP) END AS date,
        date::DATE AS day,
        date_trunc('month', date)::DATE AS month,
        CASE WHEN requests >= 0 THEN requests END AS usable_requests,
        rates.rate,
        usable_requests * rates.rate / 1000 AS wh
    FROM usage_log u
    LEFT JOIN rules r ON u.model = r.model
    LEFT JOIN rates ON r.aie_name = rates.aie_name
),
current_usage AS (
    SELECT * FROM usage
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY exported_at DESC) = 1
),
-- Every reading once, with unusable values as nulls.
readings AS (
    SELECT DISTINCT reading_id, meter_id, site, read_at, read_at::DATE AS day, renewable,
        CASE WHEN isfinite(kwh) AND kwh >= 0 THEN kwh END AS kwh,
        CASE WHEN isfinite(co2_g_per_kwh) AND co2_g_per_kwh >= 0 THEN co2_g_per_kwh END AS intensity
    FROM energy_readings
),
-- The rules after replaying the edits. An original rule counts as an edit before all others.
edited_rules AS (
    SELECT model,
        arg_max(task, step) FILTER (task IS NOT NULL) AS task,
        arg_max(hf_url, step) FILTER (hf_url IS NOT NULL) AS hf_url
    FROM (
        SELECT * FROM (
            SELECT model, task, hf_url, false AS is_delete, 0 AS step FROM alias_rules
            UNION ALL
            SELECT model, task, hf_url, is_delete, row_number() OVER (ORDER BY edited_at, edit_id)
            FROM rule_edits
        )
        QUALIFY step > coalesce(max(step) FILTER (is_delete) OVER (PARTITION BY model), -1)
    )
    GROUP BY model
),
-- The header (with a null line_id) and the lines of every listed file, cut into unquoted fields.
csv_text AS (
    SELECT *,
        regexp_full_match(line_text, ' *\r?') AS is_blank,
        [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(
                ',' || regexp_replace(line_text, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1
            )
        ] AS fields
    FROM (
        SELECT NULL AS line_id, file_path, ltrim(header_line, chr(65279)) AS line_text
        FROM csv_files
        UNION ALL SELECT line_id, file_path, line_text FROM energy_lines
        WHERE file_path LIKE 'energy/%'
        UNION ALL SELECT line_id, file_path, line_text FROM usage_lines
        WHERE file_path LIKE 'usage/%'
        UNION ALL SELECT line_id, file_path, line_text FROM score_lines
        WHERE file_path LIKE 'scores/%'
    )
),
files AS (
    SELECT file_path, uploaded_at, fields AS header,
        regexp_extract(file_path, '^(.*)/', 1) AS folder,
        string_split(file_path, '/')[-1] AS name,
        regexp_replace(name, '^(\.*[^.].*)\.[^.]*$', '\1') AS stem,
        name LIKE '%.csv' AND name NOT LIKE '.%' AS is_csv,
        CASE WHEN regexp_matches(file_path, '^scores/energy_score_data_(0[1-9]|1[0-2])_\d\d/')
            THEN make_date(2000 + file_path[29:30]::INT, file_path[26:27]::INT, 1) END
                AS snapshot_month,
        snapshot_month IS NOT NULL AND is_csv
            AND len(string_split(file_path, '/')) = 3 AS is_score_file
    FROM csv_files JOIN csv_text USING (file_path)
    WHERE line_id IS NULL
),
-- Every record, with its non-missing values by header name.
records AS (
    SELECT files.*, line_id,
        len(fields) > len(header) AS is_long,
        map(header, [
            CASE WHEN NOT list_contains([
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ], value) THEN value END
            FOR value IN list_resize(fields, len(header))
        ]) AS texts
    FROM files JOIN csv_text USING (file_path)
    WHERE line_id IS NOT NULL AND NOT is_blank
),
-- The accepted records, with the values that fit each type.
accepted AS (
    SELECT *,
        map(header, [
            CASE WHEN regexp_full_match(value, '[+-]?\d+') THEN try_cast(value AS BIGINT) END
            FOR value IN map_values(texts)
        ]) AS bigints,
        map(header, [
            CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(value AS DOUBLE) END
            FOR value IN map_values(texts)
        ]) AS doubles,
        map(header, [
            CASE WHEN value IN ('True', 'TRUE', 'true') THEN true
                WHEN value IN ('False', 'FALSE', 'false') THEN false END
            FOR value IN map_values(texts)
        ]) AS booleans
    FROM records
    WHERE NOT is_long
),
file_columns AS (
    SELECT file_path, position::INT AS position, column_name,
        count(texts[column_name]) AS n_values,
        count(line_id) - n_values AS n_missing,
        CASE WHEN n_values = 0 THEN 'double'
            WHEN count(bigints[column_name]) = n_values THEN 'bigint'
            WHEN count(doubles[column_name]) = n_values THEN 'double'
            WHEN count(booleans[column_name]) = n_values THEN 'boolean'
            ELSE 'string' END AS inferred_type
    FROM (SELECT file_path, unnest(header) AS column_name, unnest(range(len(header))) AS position
        FROM files)
    LEFT JOIN accepted USING (file_path)
    GROUP BY 1, 2, 3
),
energy_records AS (
    SELECT texts['site'] AS site, texts['meter_id'] AS meter_id, bigints['year'] AS year,
        texts['read_on'] AS read_on, doubles['kwh'] AS kwh, booleans['renewable'] AS renewable,
        bigints['co2_g_per_kwh'] AS co2_g_per_kwh, texts['estimated'] AS estimated,
        texts['rack'] AS rack, doubles['spare'] AS spare, texts['note'] AS note,
        doubles['co2_g_per_kwh'] AS co2_as_double
    FROM accepted
    WHERE file_path = 'energy/site_energy.csv'
),
export_records AS (
    SELECT file_path, uploaded_at, line_id, bigints['usage_id'] AS usage_id,
        texts['Date'] AS usage_date,
        CASE WHEN regexp_full_match(usage_date,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND usage_date >= '0001' THEN try_cast(usage_date AS TIMESTAMP) END AS date,
        texts['Model'] AS model, bigints['user_id'] AS user_id, texts['team'] AS team,
        texts['site'] AS site, bigints['requests'] AS requests, bigints['tokens'] AS tokens,
        texts['note'] AS note
    FROM accepted
    WHERE folder = 'usage' AND is_csv
),
score_records AS (
    SELECT snapshot_month, stem AS type, texts['model'] AS model,
        string_split(model, '/')[1] AS company, string_split(model, '/')[2] AS model_name,
        doubles['score'] AS score, bigints['stars'] AS stars, texts['hardware'] AS hardware,
        texts['test_date'] AS test_date, texts['note'] AS note,
        coalesce(model LIKE '%/%/%', false) AS several_slashes
    FROM accepted
    WHERE is_score_file
)
