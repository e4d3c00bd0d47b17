"""Data quality reports on received data, missing data and rows excluded from the builds."""
