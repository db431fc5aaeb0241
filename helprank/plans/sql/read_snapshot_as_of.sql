SELECT * EXCLUDE (file_path, snapshot_at)
FROM (${import_request_archive})
WHERE snapshot_at <= TIMESTAMPTZ '2024-01-20 00:00:00+00'
QUALIFY snapshot_at = max(snapshot_at) OVER ()
