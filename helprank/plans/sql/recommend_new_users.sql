WITH validated AS MATERIALIZED (${validate_new_user_calls}),
visitors AS (SELECT DISTINCT age, gender, user_district FROM validated WHERE status = 'ok')
SELECT call_id, if(status = 'ok', 'ok', 'invalid') AS status, if(status = 'ok', ${page_slice}, NULL) AS page
FROM validated
JOIN (SELECT DISTINCT call_id, page_start, page_end FROM new_user_calls) USING (call_id)
LEFT JOIN (${visitor_rankings}) USING (age, gender, user_district)
