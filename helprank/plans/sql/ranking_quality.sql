WITH found AS (
    SELECT user_id, count(*) AS relevant_count, count(position)::INT AS hit_count,
        coalesce(sum(1 / log2(position + 2)), 0) AS gain
    FROM (${action_rates})
    JOIN (${user_inputs}) USING (user_id)
    JOIN (${request_inputs}) USING (help_request_id)
    LEFT JOIN (${recommend_all_users}) USING (user_id, help_request_id)
    WHERE action_rate >= 6 AND NOT is_taken
    GROUP BY user_id
)
SELECT user_id, relevant_count, hit_count, hit_count / relevant_count AS recall,
    gain / list_sum([1 / log2(place + 2) FOR place IN range(least(relevant_count, 20))]) AS ndcg
FROM found
