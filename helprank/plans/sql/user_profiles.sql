SELECT u.* EXCLUDE (gender), 2024 - year(date_of_birth) AS age, gender,
    (SELECT string_agg(c.name, ',' ORDER BY c.name)
     FROM interests i JOIN categories c ON c.id = i.category_id
     WHERE i.user_id = u.id) AS user_interest
FROM app_users u
