"""Training, persistence, scoring and evaluation of predictive maintenance models."""
