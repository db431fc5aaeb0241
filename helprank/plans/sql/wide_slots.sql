SELECT user_id, help_request_id, ${slot_list} AS slots
FROM (${encoded_pairs})
