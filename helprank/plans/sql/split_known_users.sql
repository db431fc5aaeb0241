SELECT user_id, user_id IN (SELECT id FROM app_users) AS is_known,
    count(DISTINCT call_id) AS call_count, max(called_at) AS last_called_at
FROM page_calls
WHERE user_id IS NOT NULL
GROUP BY user_id
