SELECT user_id, help_request_id, label, wide_score, deep_score, score
FROM (${scored_pairs})
