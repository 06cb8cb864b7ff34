"""Structured Streaming jobs: call-record ingest, running degrees, extract cleaning.

Each job reads arriving files with a declared schema, keeps its
deduplication state in the query's checkpoint, and writes through a sink
that is exactly-once across restarts (the file sink's commit log, or
idempotent per-batch overwrites in ``foreachBatch``).
"""
