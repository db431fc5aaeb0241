SELECT user_id, help_request_id, max(rate) AS action_rate, count(*) AS action_count,
    count(*) - count(rate) AS unrated_count
FROM (${rated_actions})
GROUP BY ALL
