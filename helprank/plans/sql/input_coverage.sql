WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (user_id, help_request_id))::TEXT FROM (${training_set}))
    UNPIVOT INCLUDE NULLS (value FOR input_name IN (*))
),
classified AS (
    SELECT input_name,
        CASE WHEN coalesce(value, '') = '' THEN 'missing'
             WHEN input_name = 'price' AND NOT isfinite(try_cast(value AS DOUBLE)) THEN 'missing'
             WHEN input_name LIKE '%district' AND NOT list_contains(${district_list}, value) THEN 'unknown'
             WHEN input_name = 'gender' AND value NOT IN ('Male', 'Female') THEN 'unknown'
             ELSE 'usable' END AS verdict
    FROM cells
)
SELECT input_name, count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'unknown') AS unknown_count, count(*) FILTER (verdict = 'usable') AS usable_count
FROM (SELECT unnest(['action_rate'] || ${input_list}) AS input_name) LEFT JOIN classified USING (input_name)
GROUP BY ALL
