"""Airline on-time performance on Apache Spark: from crawled pages to delay reports."""

__version__ = "0.1.0"
