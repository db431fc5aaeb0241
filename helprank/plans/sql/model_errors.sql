-- One row of metrics for `model`, which the including statement defines.
WITH raw_rows AS (${labelled_pairs}),
scored AS MATERIALIZED (SELECT label, score FROM (${scored_rows})),
levels AS (
    SELECT label <> 0 AS is_positive, len([k FOR k IN range(1, 199) IF score > k / 199]) AS level, count(*) AS n
    FROM scored
    GROUP BY ALL
)
SELECT count(*) AS pair_count, avg(abs(score - label)) AS mae, avg((score - label) ^ 2) AS mse,
    (SELECT sum(p.n * q.n * (sign(p.level - q.level) + 1) / 2) / sum(p.n * q.n)
     FROM levels p, levels q
     WHERE p.is_positive AND NOT q.is_positive) AS auc
FROM scored
