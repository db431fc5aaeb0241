"""The Wide & Deep model: its feature spec, weights, scoring and distributed training."""
