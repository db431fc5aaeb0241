SELECT id AS help_request_id, category, title, description, district AS help_request_district, price, is_taken
FROM (${request_profiles})
