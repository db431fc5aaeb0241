WITH batch AS (
    SELECT place, avg(x) AS batch_mean, var_pop(x) AS batch_variance
    FROM (SELECT unnest(inputs) AS x, generate_subscripts(inputs, 1) AS place FROM (${deep_inputs}))
    GROUP BY place
)
SELECT (place - 1)::INT AS input_no, batch_mean, batch_variance,
    0.99 * m.weights[place] + 0.01 * batch_mean AS moving_mean,
    0.99 * v.weights[place] + 0.01 * batch_variance AS moving_variance
FROM batch, (${current_model}) m, (${current_model}) v
WHERE m.tensor = 'norm_mean' AND v.tensor = 'norm_variance'
