"""Queries on daily prices."""
