WITH features (feature, first_slot, size) AS (
    VALUES ('user_district', 0, 18), ('gender', 18, 2), ('help_request_district', 20, 18), ('title', 38, 300),
        ('user_interest', 338, 200), ('category', 538, 200), ('description', 738, 400), ('age', 1138, 10),
        ('cross', 1148, 200)
),
codes AS (SELECT feature, first_slot, unnest(range(size))::INT AS code FROM features),
used AS (SELECT unnest(${slot_list}) AS used_slot, label FROM (${encoded_pairs}))
SELECT first_slot + code AS slot, feature, code, count(label) AS pair_count, avg(label) AS mean_label
FROM codes LEFT JOIN used ON used_slot = first_slot + code
GROUP BY ALL
