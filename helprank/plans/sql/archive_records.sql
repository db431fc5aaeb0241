-- The records of the well-named files; record 1 is the header.
WITH files AS (
    SELECT *,
        regexp_extract(file_path, '(?:^|/)HelpRequestData_([0-9]{8}_[0-9]{6})\.csv$', 1) AS snapshot_version,
        try_strptime(snapshot_version || '+00', '%d%m%Y_%H%M%S%z') AS snapshot_at,
        regexp_extract_all(csv_text, '(?s)((?:"[^"]*"|[^"])*?)\r\n', 1) AS records
    FROM request_archive
),
records AS (
    SELECT file_path, snapshot_version, snapshot_at, unnest(records) AS record,
        generate_subscripts(records, 1) AS record_no
    FROM files
    WHERE snapshot_at IS NOT NULL
),
split AS (
    SELECT *,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM records
)
SELECT *,
    coalesce(
        record_no > 1 AND len(fields) = 7
        AND fields[1] SIMILAR TO '-?[0-9]+' AND try_cast(fields[1] AS BIGINT) IS NOT NULL
        AND coalesce(fields[3], '0') SIMILAR TO '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'
        AND fields[6] IN ('True', 'False'),
        false
    ) AS is_valid
FROM split
