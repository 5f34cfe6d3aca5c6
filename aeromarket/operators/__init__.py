"""The analyses, as functions from DataFrames to lazy DataFrames."""
