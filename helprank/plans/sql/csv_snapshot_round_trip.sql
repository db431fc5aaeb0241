SELECT user_id, help_request_id, action_rate, age,
    nullif(COLUMNS(['user_district', 'gender', 'user_interest', 'category', 'title', 'description',
                    'help_request_district']), ''),
    price
FROM (${training_set})
