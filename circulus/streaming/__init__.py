"""Continuous loads with Structured Streaming.

Both streams write through ``foreachBatch`` so that every micro-batch is
idempotent: a batch replayed after a failure rewrites exactly what it wrote
before, and the checkpoint records which batches are committed.
"""
