SELECT * FROM (${user_rankings}) WHERE position < 20
