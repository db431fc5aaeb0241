WITH links (table_name, column_name, id, is_known, whole_row) AS (
    SELECT 'interests', 'user_id', user_id,
        user_id IN (SELECT id FROM app_users), to_json(t) FROM interests t
    UNION ALL SELECT 'interests', 'category_id', category_id,
        category_id IN (SELECT id FROM categories), to_json(t) FROM interests t
    UNION ALL SELECT 'help_request_categories', 'help_request_id', help_request_id,
        help_request_id IN (SELECT id FROM help_requests), to_json(t) FROM help_request_categories t
    UNION ALL SELECT 'help_request_categories', 'category_id', category_id,
        category_id IN (SELECT id FROM categories), to_json(t) FROM help_request_categories t
    UNION ALL SELECT 'user_actions', 'user_id', user_id,
        user_id IN (SELECT id FROM app_users), to_json(t) FROM user_actions t
    UNION ALL SELECT 'user_actions', 'help_request_id', help_request_id,
        help_request_id IN (SELECT id FROM help_requests), to_json(t) FROM user_actions t
),
checked (table_name, column_name) AS (
    VALUES ('interests', 'user_id'), ('interests', 'category_id'),
        ('help_request_categories', 'help_request_id'), ('help_request_categories', 'category_id'),
        ('user_actions', 'user_id'), ('user_actions', 'help_request_id')
)
SELECT table_name, column_name, count(whole_row) AS row_count, count(whole_row) - count(id) AS null_rows,
    count(id) FILTER (NOT is_known) AS dangling_rows, count(DISTINCT id) FILTER (NOT is_known) AS dangling_ids,
    count(whole_row) - count(DISTINCT whole_row) AS repeated_rows
FROM checked LEFT JOIN links USING (table_name, column_name)
GROUP BY ALL
