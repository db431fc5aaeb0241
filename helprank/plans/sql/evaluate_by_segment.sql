SELECT feature, code, count(*) AS pair_count, avg(label) AS mean_label, avg(score) AS mean_score,
    avg(abs(score - label)) AS mae, avg((score - label) ^ 2) AS mse
FROM (
    SELECT label, score, unnest(['user_district', 'gender', 'age', 'help_request_district']) AS feature,
        unnest([user_district_code, gender_code, age_code, help_request_district_code]) AS code
    FROM (${scored_pairs})
)
GROUP BY ALL
