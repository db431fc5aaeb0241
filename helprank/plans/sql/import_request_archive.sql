SELECT file_path, snapshot_version, snapshot_at, try_cast(fields[1] AS BIGINT) AS id, fields[2] AS district,
    try_cast(fields[3] AS DOUBLE) AS price, fields[4] AS title, fields[5] AS description,
    fields[6] = 'True' AS is_taken, fields[7] AS category
FROM (${archive_records})
WHERE is_valid
