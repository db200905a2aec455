"""Marketplace analytics on Spark: from raw CSV deliveries to tested fact tables and reports."""

__version__ = "0.1.0"
