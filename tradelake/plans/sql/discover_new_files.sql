SELECT file_name, extension, row_number() OVER (ORDER BY file_name) AS queue_no
FROM data_files ANTI JOIN processed_files ON file_name = source_name
