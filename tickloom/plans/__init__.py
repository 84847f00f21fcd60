"""Predefined queries. Each takes a Spark session and a directory of inputs stored by name.

A query that runs a job writes to a new directory under `spark.checkpoint.dir`; call the job
directly to choose the output paths.
"""
