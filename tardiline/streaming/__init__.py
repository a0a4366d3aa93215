"""Structured Streaming versions of the jobs, reading from an inbox directory of Parquet files.

Progress is checkpointed in the output directory, so a job can stop after any batch and resume. Spark may replay
the last batch after a crash, so every write is idempotent.
"""
