SELECT model_version, tensor, count(DISTINCT row_no)::INT AS row_count, max(place)::INT AS width,
    count(*) FILTER (weight <> 0) AS nonzero_count, sum((row_no + 1) * place * weight::DOUBLE) AS checksum
FROM (
    SELECT * EXCLUDE (weights), unnest(weights) AS weight, generate_subscripts(weights, 1) AS place
    FROM model_weights
)
GROUP BY ALL
