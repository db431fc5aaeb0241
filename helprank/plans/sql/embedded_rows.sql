-- Adds the deep `inputs` under `model` to `raw_rows`; the including statement defines both.
WITH vectors AS (
    SELECT * FROM model
    UNION ALL SELECT tensor, -1, [0::DOUBLE FOR weight IN weights] FROM model WHERE row_no = 0
)
SELECT r.*,
    list_concat([age::DOUBLE, price], e1.weights, e2.weights, e3.weights, e4.weights,
                e5.weights, e6.weights, e7.weights, e8.weights) AS inputs
FROM (${encoded_rows}) r
LEFT JOIN vectors e1 ON e1.tensor = 'embedding_user_district' AND e1.row_no = user_district_code
LEFT JOIN vectors e2 ON e2.tensor = 'embedding_gender' AND e2.row_no = gender_code
LEFT JOIN vectors e3 ON e3.tensor = 'embedding_help_request_district' AND e3.row_no = help_request_district_code
LEFT JOIN vectors e4 ON e4.tensor = 'embedding_title' AND e4.row_no = title_code
LEFT JOIN vectors e5 ON e5.tensor = 'embedding_user_interest' AND e5.row_no = user_interest_code
LEFT JOIN vectors e6 ON e6.tensor = 'embedding_category' AND e6.row_no = category_code
LEFT JOIN vectors e7 ON e7.tensor = 'embedding_description' AND e7.row_no = description_code
LEFT JOIN vectors e8 ON e8.tensor = 'embedding_age' AND e8.row_no = age_code
