SELECT file_id,
       first_value(file_id) OVER same_bytes AS original_file_id,
       row_number() OVER same_bytes = 1 AS passed,
       octet_length(file_bytes)::BIGINT AS size_bytes
FROM csv_files
WINDOW same_bytes AS (PARTITION BY file_bytes ORDER BY arrived_at, file_id)
