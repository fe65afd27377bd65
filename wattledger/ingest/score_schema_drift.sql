WITH compared AS (
    SELECT stem AS type, snapshot_month, file_path,
        lag(snapshot_month) OVER uploads AS previous_month,
        lag(file_path) OVER uploads AS previous_path,
        list_distinct(header || lag(header) OVER uploads) AS names
    FROM files
    WHERE is_score_file
    WINDOW uploads AS (PARTITION BY stem ORDER BY snapshot_month)
    QUALIFY previous_month IS NOT NULL
)
SELECT type, snapshot_month, c.column_name, previous_month,
    o.position AS old_position, n.position AS new_position,
    o.inferred_type IN ('bigint', 'double') AS was_numeric,
    n.inferred_type IN ('bigint', 'double') AS is_numeric
FROM (SELECT *, unnest(names) AS column_name FROM compared) c
LEFT JOIN file_columns o ON o.file_path = c.previous_path AND o.column_name = c.column_name
LEFT JOIN file_columns n ON n.file_path = c.file_path AND n.column_name = c.column_name
WHERE old_position IS DISTINCT FROM new_position OR was_numeric IS DISTINCT FROM is_numeric
