SELECT user_id, help_request_id,
    if(category = '', -1,
       ('0x' || md5(age_code || ':' || category_code)[:15])::BIGINT % 20)::INT AS age_category_code,
    if(gender = '' OR help_request_district = '', -1,
       ('0x' || md5(gender_code || ':' || help_request_district_code)[:15])::BIGINT % 20)::INT AS gender_district_code
FROM (${encoded_pairs})
