SELECT * EXCLUDE (action_rate), coalesce(action_rate, 0)::DOUBLE AS label
FROM (${training_set})
