"""Metrics, fold statistics and model-selection tables."""
