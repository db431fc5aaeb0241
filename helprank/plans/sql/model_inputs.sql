WITH raw_rows AS (${labelled_pairs})
SELECT * REPLACE (coalesce(user_id, 0)::TEXT AS user_id, coalesce(help_request_id, 0)::TEXT AS help_request_id)
FROM (${filled_rows})
