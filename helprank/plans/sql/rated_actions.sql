SELECT *,
    CASE action_type
        WHEN 'dislike' THEN 0 WHEN 'view' THEN 3 WHEN 'like' THEN 6 WHEN 'bookmark' THEN 7 WHEN 'commit' THEN 10
    END AS rate
FROM user_actions
