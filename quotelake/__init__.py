"""Cryptocurrency market ELT and analytics on Apache Spark.

Landed API responses are loaded into append-only raw tables. The latest snapshot is published as
best buy and sell routes and a market overview, subject to data quality checks. The full history
feeds quality reports, analytics, models and streaming jobs.
"""

__version__ = "0.2.0"
