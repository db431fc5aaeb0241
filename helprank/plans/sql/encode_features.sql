SELECT user_id, help_request_id, age::DOUBLE AS age, price, COLUMNS('_code$')
FROM (${encoded_pairs})
