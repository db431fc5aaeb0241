SELECT id, snapshot_at, is_taken, price, count(*) OVER (PARTITION BY id) AS record_count
FROM (${import_request_archive})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, is_taken DESC, price DESC) = 1
