-- Adds the nine codes to `raw_rows`, which the including statement defines.
SELECT *,
    coalesce(list_position(${district_list}, user_district), 0) - 1 AS user_district_code,
    CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 ELSE -1 END AS gender_code,
    coalesce(list_position(${district_list}, help_request_district), 0) - 1 AS help_request_district_code,
    if(title = '', -1, ('0x' || md5(title)[:15])::BIGINT % 300)::INT AS title_code,
    if(user_interest = '', -1, ('0x' || md5(user_interest)[:15])::BIGINT % 200)::INT AS user_interest_code,
    if(category = '', -1, ('0x' || md5(category)[:15])::BIGINT % 200)::INT AS category_code,
    if(description = '', -1, ('0x' || md5(description)[:15])::BIGINT % 400)::INT AS description_code,
    greatest(0, least(age // 10, 9))::INT AS age_code,
    if(user_district = '' OR help_request_district = '', -1,
       ('0x' || md5(user_district_code || ':' || help_request_district_code)[:15])::BIGINT % 200)::INT AS cross_code
FROM (${filled_rows})
