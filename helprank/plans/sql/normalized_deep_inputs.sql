WITH norm AS (
    PIVOT (${current_model}) ON tensor IN ('norm_mean', 'norm_variance', 'norm_scale', 'norm_shift')
    USING any_value(weights)
)
SELECT user_id, help_request_id,
    [norm_scale[i] * (x - norm_mean[i]) / sqrt(norm_variance[i] + 0.001) + norm_shift[i] FOR x, i IN inputs] AS inputs
FROM (${deep_inputs}), norm
WHERE row_no = 0
