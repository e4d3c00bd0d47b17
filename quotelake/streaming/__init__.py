"""Structured Streaming jobs that update tables incrementally as files land.

These jobs accept arbitrarily late data, so no watermark could bound a state store. They persist
their state in tables instead, where a micro-batch rewrites only the data it affects.
"""
