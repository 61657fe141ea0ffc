"""Incremental jobs on Structured Streaming.

Each job reads a landing folder as a file stream and keeps its progress in a checkpoint
folder. Writes are either Spark's own exactly-once file sink or appends that a replayed
batch may repeat without changing the result, so a stop and restart neither loses nor
repeats rows, and nothing written is ever removed.
"""
