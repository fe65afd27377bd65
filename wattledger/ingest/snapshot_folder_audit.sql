SELECT file_path, stem, snapshot_month,
    CASE WHEN snapshot_month IS NULL THEN 'bad_folder'
        WHEN file_path LIKE 'scores/%/%/%' THEN 'nested'
        WHEN name LIKE '.%' THEN 'hidden'
        WHEN NOT is_csv THEN 'not_csv'
        ELSE 'ok' END AS status,
    (SELECT count(*) FROM records WHERE records.file_path = files.file_path) AS n_records
FROM files
WHERE file_path LIKE 'scores/%'
