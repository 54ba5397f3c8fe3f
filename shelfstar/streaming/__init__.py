"""Structured Streaming versions of landing and the loads.

Each stream reads newly arrived Parquet files, keeps its progress in a
checkpoint, and writes every micro-batch with ``foreachBatch`` into a
partition named after the batch id.  A batch replayed after a restart
rewrites its own partition with the same rows, so the sinks are exactly-once
across restarts.
"""
