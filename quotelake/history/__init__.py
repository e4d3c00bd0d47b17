"""Jobs that build and maintain persisted tables from the full raw history."""
