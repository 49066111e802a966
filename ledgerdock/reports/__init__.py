"""Read-only checks and summaries. Each takes DataFrames and returns a DataFrame."""
