"""Structured Streaming jobs over the message stream.

Each job reads messages with ``readStream`` (Kafka in production, a folder of
Parquet slices when replaying a captured table), keeps its running totals in
Spark's state store, checkpoints to a folder of its own, and writes the full
snapshot after every micro-batch.
"""
