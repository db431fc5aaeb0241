SELECT user_id, age, user_district, gender, user_interest,
    user_district_code, gender_code, user_interest_code, age_code
FROM (${encoded_profiles})
WHERE user_id IS NOT NULL
