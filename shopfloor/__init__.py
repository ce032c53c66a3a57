"""Retail sales analytics on Spark: reports, roll-ups, corrections, business rules and streams."""

__version__ = "0.1.0"
