-- The wide slots that an encoded row sets.
[slot FOR slot IN [
    nullif(user_district_code, -1) + 0,
    nullif(gender_code, -1) + 18,
    nullif(help_request_district_code, -1) + 20,
    nullif(title_code, -1) + 38,
    nullif(user_interest_code, -1) + 338,
    nullif(category_code, -1) + 538,
    nullif(description_code, -1) + 738,
    nullif(age_code, -1) + 1138,
    nullif(cross_code, -1) + 1148
] IF slot IS NOT NULL]
