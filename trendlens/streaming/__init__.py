"""Structured Streaming jobs: incremental ingest and incremental refreshes.

Each job reads a table as a file stream with a declared schema, processes
micro-batches with ``foreachBatch`` and keeps its progress in a checkpoint, so
a stopped job resumes where it left off.  Writes are idempotent per batch or
per run, so a batch replayed after a failure leaves the same result.
"""
