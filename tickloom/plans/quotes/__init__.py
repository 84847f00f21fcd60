"""Queries on intraday quotes."""
