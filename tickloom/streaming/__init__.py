"""Structured Streaming jobs that update tables incrementally as new files arrive.

Each job returns its running query and resumes from its checkpoint on restart. No job sets a
watermark: rows can arrive days late, and dropping one would leave a table permanently incorrect.
State is kept in tables rather than Spark's state store, and each micro-batch reads only the date
partitions it affects.
"""
