WITH RECURSIVE calls AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY called_at, call_id) AS step, call_id, left(model_name, -4) AS model,
        user_data_name AS users, help_request_data_name AS requests
    FROM (SELECT DISTINCT * FROM release_calls)
),
walk (step, call_id, decision, model, users, requests, release_no) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::TEXT, NULL::TEXT, NULL::TEXT, NULL::TEXT, 0::BIGINT
    UNION ALL
    SELECT c.step, c.call_id,
        CASE WHEN c.model IS NULL OR c.users IS NULL OR c.requests IS NULL THEN 'invalid'
             WHEN c.model = w.model THEN 'same_model'
             WHEN c.users = w.users THEN 'same_user_data'
             WHEN c.requests = w.requests THEN 'same_request_data'
             ELSE 'accepted' END AS verdict,
        if(verdict = 'accepted', c.model, w.model),
        if(verdict = 'accepted', c.users, w.users),
        if(verdict = 'accepted', c.requests, w.requests),
        w.release_no + (verdict = 'accepted')::INT
    FROM walk w JOIN calls c ON c.step = w.step + 1
)
SELECT call_id, decision, model AS model_version, release_no FROM walk WHERE step > 0
