"""Relational and learning operators: each takes DataFrames and returns a DataFrame."""
