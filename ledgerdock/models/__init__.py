"""Models trained on historical data and applied to incoming records."""
