-- The ranked `ids` for each of the distinct `visitors`, which the including statement defines.
WITH model AS (${current_model}),
raw_rows AS (SELECT *, '' AS user_interest FROM visitors, (${request_inputs}) WHERE NOT is_taken)
SELECT age, gender, user_district, list(help_request_id::TEXT ORDER BY score DESC, help_request_id) AS ids
FROM (${scored_rows})
WHERE score >= 2.0
GROUP BY ALL
