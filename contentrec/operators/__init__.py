"""Transformations used by the jobs. Each takes one or more DataFrames and returns a DataFrame."""
