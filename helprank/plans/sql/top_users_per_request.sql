SELECT help_request_id,
    (row_number() OVER (PARTITION BY help_request_id ORDER BY score DESC, user_id) - 1)::INT AS position,
    user_id, score
FROM (${scored_candidates})
WHERE score >= 2.0
QUALIFY position < 20
