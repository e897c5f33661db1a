"""The analyses, each a function of input DataFrames returning a DataFrame."""
