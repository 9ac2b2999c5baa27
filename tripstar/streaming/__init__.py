"""Structured Streaming jobs: deliveries are loaded as they land.

Each stream keeps its progress in a checkpoint folder, so a stopped query
restarts after the last committed micro-batch. Sinks are ``foreachBatch``
functions built on the same idempotent loads as the batch runs, so a
replayed micro-batch leaves the tables as they were.
"""
