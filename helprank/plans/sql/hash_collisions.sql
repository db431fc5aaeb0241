WITH texts AS (
    SELECT unnest(['user_interest', 'title', 'category', 'description']) AS feature,
        unnest([user_interest, title, category, description]) AS text,
        unnest([user_interest_code, title_code, category_code, description_code]) AS code
    FROM (${encoded_profiles})
)
SELECT feature, code, sum(profiles)::BIGINT AS profile_count, count(*) AS text_count, max(profiles) AS top_text_count
FROM (SELECT feature, code, text, count(*) AS profiles FROM texts WHERE text <> '' GROUP BY ALL)
GROUP BY ALL
