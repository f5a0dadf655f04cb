"""Warehouse loading and table audits on Apache Spark."""

__version__ = "0.1.0"
