"""Retail vendor performance analytics on Spark: from raw exports to weekly reviews."""

__version__ = "0.1.0"
