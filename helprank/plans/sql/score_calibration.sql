SELECT greatest(-1, least(floor(score), 10))::INT AS band, count(*) AS pair_count, avg(score) AS mean_score,
    avg(label) AS mean_label, count(*) FILTER (label = 10) AS commit_count
FROM (${score_pairs})
GROUP BY ALL
