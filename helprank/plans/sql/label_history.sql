WITH arrivals AS (
    SELECT *, to_timestamp((floor(epoch(stored_at) / 3600) + 1) * 3600) AS valid_from
    FROM (${rated_actions})
    WHERE stored_at IS NOT NULL
),
runs AS (
    SELECT user_id, help_request_id, valid_from,
        max(rate) OVER (PARTITION BY user_id, help_request_id ORDER BY valid_from) AS action_rate
    FROM arrivals
)
SELECT user_id, help_request_id, min(valid_from) AS valid_from,
    lead(min(valid_from)) OVER (PARTITION BY user_id, help_request_id ORDER BY min(valid_from)) AS valid_to,
    action_rate
FROM runs
GROUP BY user_id, help_request_id, action_rate
