SELECT split_part(source_file, '.', 1) AS folder, * EXCLUDE (source_file)
FROM arrival_records
