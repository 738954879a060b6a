"""Operators for preparing text corpora: search, deduplication, filtering, formatting and
tokenisation, each a function from DataFrames to a DataFrame."""
