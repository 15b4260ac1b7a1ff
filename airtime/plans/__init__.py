"""Composite jobs: each takes input DataFrames (or a TableSet) and returns a DataFrame."""
