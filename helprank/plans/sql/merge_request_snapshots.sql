SELECT id, district, price, title, description, is_taken, category,
    min(snapshot_at) OVER (PARTITION BY id) AS first_seen_at,
    snapshot_at AS last_seen_at,
    snapshot_at < max(snapshot_at) OVER () AS is_removed
FROM (${import_request_archive})
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY snapshot_at DESC, district DESC, price DESC, title DESC, description DESC, is_taken DESC, category DESC
) = 1
