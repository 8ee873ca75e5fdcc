"""Structured Streaming jobs.

Each job takes a lakehouse and a streaming DataFrame, processes the available data, and returns. Checkpoints
are stored in the lakehouse folder, so the next call resumes where the last one stopped. Spark may replay a
micro-batch after a failure, so every job writes idempotently.
"""
