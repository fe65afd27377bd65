SELECT file_path,
    count(line_id) AS n_lines,
    count(line_id) FILTER (is_blank) AS n_blank,
    count(line_id) FILTER (NOT is_blank AND len(fields) < len(header)) AS n_short,
    count(line_id) FILTER (NOT is_blank AND len(fields) > len(header)) AS n_long,
    n_lines - n_blank - count(DISTINCT line_text) FILTER (line_id IS NOT NULL AND NOT is_blank)
        AS n_repeated,
    [
        required FOR required IN CASE WHEN file_path LIKE 'usage/%' THEN ['Date', 'Model']
            WHEN file_path LIKE 'scores/%' THEN ['model']
            ELSE [] END
        IF NOT list_contains(header, required)
    ] AS absent_columns,
    len(absent_columns) = 0 AND n_long = 0 AS is_loadable
FROM files JOIN csv_text USING (file_path)
GROUP BY file_path, header
