SELECT file_name, checksum_sha256, size_bytes,
       CASE WHEN checksum_sha256 IN (SELECT checksum_sha256 FROM processed_files) THEN 'known'
            WHEN row_number() OVER (PARTITION BY checksum_sha256 ORDER BY modified_at, file_name) > 1 THEN 'copy'
            WHEN file_name IN (SELECT source_name FROM processed_files) THEN 'changed'
            ELSE 'new' END AS verdict
FROM data_files
