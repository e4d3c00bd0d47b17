"""Rankings, time series and route analytics for the dashboard."""
