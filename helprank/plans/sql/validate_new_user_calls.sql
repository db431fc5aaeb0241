WITH calls AS (
    -- DuckDB also accepts trailing commas, NaN and infinity, so look for those outside the strings.
    SELECT DISTINCT *,
        json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) AS is_object
    FROM new_user_calls
),
members AS (
    SELECT call_id, key, arg_max(value, id) AS value
    FROM calls, json_each(if(is_object, body, '{}'))
    GROUP BY call_id, key
),
decoded AS (
    SELECT call_id,
        max(try_cast(value ->> '$' AS BIGINT)) FILTER (
            key = 'age' AND CASE json_type(value)
                WHEN 'VARCHAR' THEN (value ->> '$') SIMILAR TO '-?[0-9]+'
                WHEN 'DOUBLE' THEN value::DOUBLE = floor(value::DOUBLE)
                ELSE json_type(value) IN ('BIGINT', 'UBIGINT') END
        ) AS age,
        max(value ->> '$') FILTER (key = 'gender' AND json_type(value) = 'VARCHAR') AS gender,
        max(value ->> '$') FILTER (key = 'userDistrict' AND json_type(value) = 'VARCHAR') AS user_district
    FROM members
    GROUP BY call_id
)
SELECT call_id,
    CASE WHEN page_start IS NULL OR page_end IS NULL THEN 'bad_page'
         WHEN is_object IS NOT true THEN 'bad_body'
         WHEN age IS NULL THEN 'bad_age'
         WHEN gender IS NULL THEN 'bad_gender'
         WHEN user_district IS NULL THEN 'bad_district'
         ELSE 'ok' END AS status,
    if(status = 'ok', age, NULL) AS age,
    if(status = 'ok', gender, NULL) AS gender,
    if(status = 'ok', user_district, NULL) AS user_district
FROM calls LEFT JOIN decoded USING (call_id)
