SELECT id AS user_id, count(*) FILTER (score >= 2.0) AS eligible_count,
    ceil(eligible_count / 20)::BIGINT AS page_count, max(score) AS best_score
FROM app_users LEFT JOIN (${scored_candidates}) c ON c.user_id = id
GROUP BY id
