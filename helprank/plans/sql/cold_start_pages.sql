WITH visitors AS (
    FROM range(100) a(age), unnest(['Male', 'Female']) g(gender), unnest(${district_list}) d(user_district)
)
SELECT age, gender, user_district, coalesce(ids[:20], []) AS page
FROM visitors LEFT JOIN (${visitor_rankings}) USING (age, gender, user_district)
