-- Fills the nine inputs of `raw_rows`, which the including statement defines.
SELECT * REPLACE (
    coalesce(age, 0) AS age,
    coalesce(user_district, '') AS user_district,
    coalesce(gender, '') AS gender,
    coalesce(user_interest, '') AS user_interest,
    coalesce(category, '') AS category,
    coalesce(title, '') AS title,
    coalesce(description, '') AS description,
    coalesce(help_request_district, '') AS help_request_district,
    if(isfinite(price), price, 0) AS price
)
FROM raw_rows
