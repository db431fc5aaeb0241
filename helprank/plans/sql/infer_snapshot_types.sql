WITH cells AS (
    SELECT snapshot_version, record_no > 1 AS is_data, unnest(fields) AS field,
        unnest(['id', 'district', 'price', 'title', 'description', 'is_taken', 'category']) AS column_name
    FROM (${archive_records})
    WHERE len(fields) = 7
)
SELECT snapshot_version, column_name,
    CASE WHEN count(field) FILTER (is_data) = 0 THEN 'empty'
         WHEN bool_and(field SIMILAR TO '-?[0-9]+') FILTER (is_data) THEN 'integer'
         WHEN bool_and(field SIMILAR TO '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') FILTER (is_data)
             THEN 'double'
         WHEN bool_and(field IN ('True', 'False')) FILTER (is_data) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(field) FILTER (is_data) AS value_count,
    count(*) FILTER (is_data AND field IS NULL) AS empty_count
FROM cells
GROUP BY snapshot_version, column_name
