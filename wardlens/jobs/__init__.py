"""Batch entry points: each reads a dataset and publishes its results in one commit."""
