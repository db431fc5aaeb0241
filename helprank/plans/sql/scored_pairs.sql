WITH model AS (${current_model}), raw_rows AS (${labelled_pairs})
SELECT * FROM (${scored_rows})
