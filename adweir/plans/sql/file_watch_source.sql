SELECT file_id, arrived_at, octet_length(file_bytes)::BIGINT AS size_bytes, sha256(file_bytes) AS sha256
FROM relay_files
WHERE size_bytes > 0
