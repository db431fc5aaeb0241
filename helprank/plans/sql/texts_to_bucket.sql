FROM (
    SELECT unnest(['user_interest', 'title', 'category', 'description']) AS feature,
        unnest([user_interest, title, category, description]) AS text
    FROM (${encoded_profiles})
)
WHERE text <> ''
UNION
SELECT 'cross', a || ':' || b FROM range(-1, 18) users(a), range(-1, 18) requests(b)
