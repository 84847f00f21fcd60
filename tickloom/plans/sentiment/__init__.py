"""Queries on article sentiment."""
