SELECT * FROM (${user_inputs}), (${request_inputs}) WHERE NOT is_taken
