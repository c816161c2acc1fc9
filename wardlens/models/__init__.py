"""Training, persistence and inference for the clinical models."""
