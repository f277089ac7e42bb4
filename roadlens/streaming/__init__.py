"""Structured Streaming jobs.

Each job reads files as a stream with a declared schema and writes through
``foreachBatch`` into a sink keyed by the micro-batch id, so that a batch
replayed after a restart replaces its own output instead of adding to it.
Progress is kept in a checkpoint folder under ``spark.checkpoint.dir``.
"""
