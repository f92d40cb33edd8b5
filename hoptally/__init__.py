"""Batch and streaming clickstream analytics for link shorteners, built on PySpark."""

__version__ = "0.1.0"
