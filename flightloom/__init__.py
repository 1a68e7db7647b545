"""Spark jobs that load a date-partitioned CSV flight feed and publish a daily status mart."""

__version__ = "0.1.0"
