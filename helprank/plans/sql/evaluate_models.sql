SELECT '31052024_221147' AS model_version, * FROM (WITH model AS (${previous_model}) FROM (${model_errors}))
UNION ALL
SELECT '31052024_231208', * FROM (WITH model AS (${current_model}) FROM (${model_errors}))
