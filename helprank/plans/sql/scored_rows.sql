-- Adds the scores under `model` to `raw_rows`; the including statement defines both.
WITH tensors AS (
    SELECT
        any_value(weights) FILTER (tensor = 'wide') AS wide,
        any_value(weights) FILTER (tensor = 'wide_bias') AS wide_bias,
        any_value(weights) FILTER (tensor = 'norm_mean') AS norm_mean,
        any_value(weights) FILTER (tensor = 'norm_variance') AS norm_variance,
        any_value(weights) FILTER (tensor = 'norm_scale') AS norm_scale,
        any_value(weights) FILTER (tensor = 'norm_shift') AS norm_shift,
        any_value(weights) FILTER (tensor = 'bias_1') AS bias_1,
        any_value(weights) FILTER (tensor = 'bias_2') AS bias_2,
        any_value(weights) FILTER (tensor = 'bias_3') AS bias_3,
        any_value(weights) FILTER (tensor = 'bias_4') AS bias_4,
        list(weights ORDER BY row_no) FILTER (tensor = 'kernel_1') AS kernel_1,
        list(weights ORDER BY row_no) FILTER (tensor = 'kernel_2') AS kernel_2,
        list(weights ORDER BY row_no) FILTER (tensor = 'kernel_3') AS kernel_3,
        list(weights ORDER BY row_no) FILTER (tensor = 'kernel_4') AS kernel_4
    FROM model
),
normalized AS (
    SELECT r.*,
        [norm_scale[i] * (x - norm_mean[i]) / sqrt(norm_variance[i] + 0.001) + norm_shift[i] FOR x, i IN inputs] AS units
    FROM (${embedded_rows}) r, tensors
),
layer_1 AS (
    SELECT r.* REPLACE ([greatest(list_dot_product(k, units) + bias_1[j], 0) FOR k, j IN kernel_1] AS units)
    FROM normalized r, tensors
),
layer_2 AS (
    SELECT r.* REPLACE ([greatest(list_dot_product(k, units) + bias_2[j], 0) FOR k, j IN kernel_2] AS units)
    FROM layer_1 r, tensors
),
layer_3 AS (
    SELECT r.* REPLACE ([greatest(list_dot_product(k, units) + bias_3[j], 0) FOR k, j IN kernel_3] AS units)
    FROM layer_2 r, tensors
)
SELECT r.* EXCLUDE (inputs, units),
    wide_bias[1] + list_sum([wide[place + 1] FOR place IN ${slot_list}]) AS wide_score,
    list_dot_product(kernel_4[1], units) + bias_4[1] AS deep_score,
    wide_score + deep_score AS score
FROM layer_3 r, tensors
