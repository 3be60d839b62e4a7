"""Crawl and data quality checks for assessing the reliability of the reports."""
