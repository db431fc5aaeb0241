WITH model AS (${current_model}), raw_rows AS (${labelled_pairs})
SELECT user_id, help_request_id, inputs FROM (${embedded_rows})
