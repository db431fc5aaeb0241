WITH model AS (${current_model}),
raw_rows AS (
    SELECT * REPLACE (
        if(input_name = 'age', NULL, age) AS age,
        if(input_name = 'price', NULL, price) AS price,
        if(input_name = 'user_district', NULL, user_district) AS user_district,
        if(input_name = 'gender', NULL, gender) AS gender,
        if(input_name = 'user_interest', NULL, user_interest) AS user_interest,
        if(input_name = 'category', NULL, category) AS category,
        if(input_name = 'title', NULL, title) AS title,
        if(input_name = 'description', NULL, description) AS description,
        if(input_name = 'help_request_district', NULL, help_request_district) AS help_request_district
    )
    FROM (${labelled_pairs}), unnest(['none'] || ${input_list}) v(input_name)
),
compared AS (
    SELECT input_name, label, score,
        max(score) FILTER (input_name = 'none') OVER (PARTITION BY user_id, help_request_id) AS ordinary
    FROM (${scored_rows})
)
SELECT input_name, avg(abs(score - label)) AS mae, avg(abs(score - ordinary)) AS mean_shift,
    count(*) FILTER ((score >= 2.0) <> (ordinary >= 2.0)) AS flipped_count
FROM unnest(${input_list}) v(input_name) LEFT JOIN compared USING (input_name)
GROUP BY ALL
