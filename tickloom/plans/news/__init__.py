"""Queries on feeds and articles."""
