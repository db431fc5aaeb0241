WITH sides AS (
    SELECT true AS trains, * FROM (${encoded_pairs})
    UNION ALL BY NAME SELECT false AS trains, * FROM (${encoded_profiles}) WHERE is_taken IS NOT true
    UNION ALL BY NAME SELECT NULL AS trains
),
codes AS (
    SELECT trains, user_id IS NOT NULL AS is_user,
        unnest(['user_district', 'gender', 'user_interest', 'age',
                'help_request_district', 'title', 'category', 'description']) AS feature,
        unnest([user_district_code, gender_code, user_interest_code, age_code,
                help_request_district_code, title_code, category_code, description_code]) AS code,
        unnest([true, true, true, true, false, false, false, false]) AS of_user
    FROM sides
),
shares AS (
    SELECT feature, count(*) FILTER (trains) AS trained, count(*) FILTER (NOT trains AND is_user = of_user) AS served,
        trained / nullif(sum(trained) OVER (PARTITION BY feature), 0)
        - served / nullif(sum(served) OVER (PARTITION BY feature), 0) AS gap
    FROM codes
    GROUP BY feature, code
)
SELECT feature, sum(abs(gap)) / 2 AS distance, sum(served)::BIGINT AS serving_rows,
    sum(if(trained = 0, served, 0))::BIGINT AS unseen_rows
FROM shares
GROUP BY ALL
