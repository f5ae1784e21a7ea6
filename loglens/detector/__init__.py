"""The attack detector: training examples, scaling, fitting, scoring and validation."""
