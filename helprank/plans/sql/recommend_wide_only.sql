WITH candidates AS (SELECT user_id, help_request_id, wide_score AS score FROM (${scored_candidates}))
SELECT * FROM (${ranked_rows}) WHERE position < 20
