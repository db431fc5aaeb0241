SELECT * FROM (${user_rankings}) WHERE user_id = (SELECT min(id) FROM app_users)
