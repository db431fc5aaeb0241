-- Every user and every request as a row of its own, with the other side missing.
WITH raw_rows AS (SELECT * FROM (${user_inputs}) UNION ALL BY NAME SELECT * FROM (${request_inputs}))
SELECT * FROM (${encoded_rows})
