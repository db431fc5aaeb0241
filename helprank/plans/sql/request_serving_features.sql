SELECT help_request_id, price, help_request_district,
    help_request_district_code, title_code, category_code, description_code
FROM (${encoded_profiles})
WHERE NOT is_taken
