"""Batch jobs. Each takes its input and output paths and is safe to rerun."""
