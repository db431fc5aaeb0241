SELECT id AS user_id, age, district AS user_district, gender, user_interest
FROM (${user_profiles})
