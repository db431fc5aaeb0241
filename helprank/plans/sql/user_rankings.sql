WITH candidates AS (${scored_candidates})
SELECT * FROM (${ranked_rows})
