"""Scheduled ELT: load the raw layer, build the refined tables and publish if quality gates pass."""
