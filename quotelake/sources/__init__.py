"""Table definitions, table storage, and readers for raw data and landed API responses."""
