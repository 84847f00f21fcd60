"""Spark jobs for share prices, financial news and news sentiment."""

__version__ = "0.2.0"
