"""Spark jobs for the maintenance and revenue warehouse of a bulk-hauling truck fleet."""

__version__ = "0.1.0"
