SELECT k::INT AS threshold_no, k / 20 AS threshold,
    count(*) FILTER (score >= k / 20 AND label >= 6) AS true_positives,
    count(*) FILTER (score >= k / 20 AND label < 6) AS false_positives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision,
    true_positives / nullif(count(*) FILTER (label >= 6), 0) AS recall,
    false_positives / nullif(count(*) FILTER (label < 6), 0) AS false_positive_rate
FROM range(200) t(k) LEFT JOIN (${score_pairs}) ON true
GROUP BY k
