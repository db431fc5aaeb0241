WITH rankings AS (
    SELECT user_id, list(help_request_id::TEXT ORDER BY position) AS ids FROM (${user_rankings}) GROUP BY user_id
)
SELECT call_id,
    CASE WHEN user_id IS NULL OR page_start IS NULL OR page_end IS NULL THEN 'invalid'
         WHEN is_known THEN 'ok' ELSE 'unknown_user' END AS status,
    CASE status WHEN 'unknown_user' THEN ['-1'] WHEN 'ok' THEN ${page_slice} END AS page
FROM (SELECT DISTINCT * FROM page_calls)
LEFT JOIN (SELECT id AS user_id, true AS is_known FROM app_users) USING (user_id)
LEFT JOIN rankings USING (user_id)
