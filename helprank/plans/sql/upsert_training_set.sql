WITH old AS (
    SELECT user_id, help_request_id, max(rate) AS rate, true AS is_stored
    FROM (${rated_actions})
    WHERE stored_at IS NULL OR stored_at < TIMESTAMPTZ '2024-05-25 00:00:00+00'
    GROUP BY user_id, help_request_id
)
SELECT t.*,
    CASE WHEN old.is_stored IS NULL THEN 'inserted'
         WHEN t.action_rate IS DISTINCT FROM old.rate THEN 'raised'
         ELSE 'unchanged' END AS change_type
FROM (${training_set}) t
LEFT JOIN old
    ON t.user_id IS NOT DISTINCT FROM old.user_id AND t.help_request_id IS NOT DISTINCT FROM old.help_request_id
