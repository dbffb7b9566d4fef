"""Operators: cleaning, data checks, catalog queries, period reports, table synthesis."""
