WITH raw_rows AS (${labelled_pairs})
SELECT * FROM (${encoded_rows})
