SELECT id, district, price, title, description, coalesce(is_taken, false) AS is_taken,
    (SELECT string_agg(c.name, ',' ORDER BY c.name)
     FROM help_request_categories l JOIN categories c ON c.id = l.category_id
     WHERE l.help_request_id = r.id) AS category
FROM help_requests r
