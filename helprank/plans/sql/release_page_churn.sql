WITH old_pages AS (
    WITH model AS (${previous_model}), raw_rows AS (${candidate_rows}), candidates AS (${scored_rows})
    SELECT * FROM (${ranked_rows}) WHERE position < 20
),
compared AS (
    SELECT user_id, o.position AS old, n.position AS new
    FROM old_pages o FULL JOIN (${recommend_all_users}) n USING (user_id, help_request_id)
)
SELECT id AS user_id, count(old)::INT AS old_count, count(new)::INT AS new_count,
    count(old + new)::INT AS shared_count, (count(*) FILTER (old = new))::INT AS same_position_count
FROM app_users LEFT JOIN compared ON compared.user_id = id
GROUP BY id
