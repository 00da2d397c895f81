"""Bankruptcy-risk analytics on Spark, from raw file ingestion to investment recommendations."""

__version__ = "0.1.0"
