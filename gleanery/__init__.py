"""Gleanery turns crawled shop pages and JSON API responses into validated tables with Spark."""

__version__ = "0.1.0"
