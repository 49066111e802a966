"""Data sources and sinks: CSV files, data directories and published tables."""
