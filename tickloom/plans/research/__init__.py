"""Queries that combine prices, news and sentiment."""
