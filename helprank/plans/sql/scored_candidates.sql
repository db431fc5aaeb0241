WITH model AS (${current_model}), raw_rows AS (${candidate_rows})
SELECT user_id, help_request_id, user_district_code, wide_score, score FROM (${scored_rows})
