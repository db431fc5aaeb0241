SELECT help_request_id, count(user_id) AS user_count, count(*) FILTER (position = 0) AS first_place_count,
    avg(position) AS mean_position
FROM (${request_inputs}) LEFT JOIN (${recommend_all_users}) USING (help_request_id)
WHERE NOT is_taken
GROUP BY ALL
