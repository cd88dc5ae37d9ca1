"""Structured Streaming jobs: the incremental versions of the batch reports.

Each job reads a table folder as a file stream, keeps its progress in a
streaming checkpoint, and writes a sink table that equals the batch result
over the same rows, whatever the split into micro-batches and across
restarts. Batch writes are keyed by the micro-batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""
