"""Data sources and sinks: input specs, external service clients and stored tables."""
