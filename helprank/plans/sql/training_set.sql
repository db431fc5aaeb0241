SELECT * EXCLUDE (action_count, unrated_count, is_taken)
FROM (${action_rates})
LEFT JOIN (${user_inputs}) USING (user_id)
LEFT JOIN (${request_inputs}) USING (help_request_id)
