SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, count(*) AS action_count,
    avg(rate) AS mean_rate, avg(abs(score - rate)) AS mae
FROM (${rated_actions}) a
JOIN (${score_pairs}) p
    ON a.user_id IS NOT DISTINCT FROM p.user_id AND a.help_request_id IS NOT DISTINCT FROM p.help_request_id
WHERE created_at IS NOT NULL AND rate IS NOT NULL
GROUP BY ALL
