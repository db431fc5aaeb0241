WITH releases AS (
    SELECT called_at, arg_max(model_version, release_no) AS model_version, max(release_no) AS release_no
    FROM (${release_decisions}) JOIN release_calls USING (call_id)
    WHERE decision = 'accepted'
    GROUP BY called_at
),
served AS (
    SELECT 'stored' AS call_kind, call_id, called_at FROM page_calls
    UNION SELECT 'new', call_id, called_at FROM new_user_calls
)
SELECT call_kind, call_id, model_version, release_no,
    (epoch_us(c.called_at) - epoch_us(r.called_at)) // 1000000 AS release_age_seconds
FROM served c ASOF LEFT JOIN releases r ON c.called_at >= r.called_at
