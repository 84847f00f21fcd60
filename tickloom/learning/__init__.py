"""Spark ML models. Each is saved to a new directory and reloaded from it before inference."""
