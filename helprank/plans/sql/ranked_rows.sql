-- Each user's whole ranking of `candidates`, which the including statement defines.
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, help_request_id) - 1)::INT AS position,
    help_request_id, score
FROM candidates
WHERE score >= 2.0
