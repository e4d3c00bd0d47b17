"""Models trained on the raw historical data."""
