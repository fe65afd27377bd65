SELECT file_path, position, column_name, inferred_type, n_values, n_missing FROM file_columns
