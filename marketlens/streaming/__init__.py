"""Structured Streaming jobs over the revision feed and the city table.

Sources are folders of Parquet files; each job keeps its progress in a checkpoint
folder, so a restart resumes where it stopped, and its sinks are either Spark's
exactly-once file sink or version folders replaced atomically per micro-batch.
"""
