SELECT snapshot_version, snapshot_at, (row_number() OVER (ORDER BY snapshot_at))::INT AS snapshot_no,
    count(DISTINCT file_path) AS file_count,
    count(*) FILTER (is_valid) AS valid_records,
    count(*) FILTER (record_no > 1 AND NOT is_valid) AS rejected_records,
    count(*) FILTER (is_valid AND fields[6] = 'False') AS open_records
FROM (${archive_records})
GROUP BY snapshot_version, snapshot_at
