"""Training, scoring and persistence for the traffic models."""
