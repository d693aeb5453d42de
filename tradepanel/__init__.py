"""Prepare, enrich and forecast monthly international trade data on Spark."""

__version__ = "0.1.0"
