"""Composed models and queries, as pure functions from DataFrames to DataFrames."""
