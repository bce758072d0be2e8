"""Structured Streaming jobs over the live feed of deliveries.

Corrections can arrive months late and must not be dropped, so no job sets a watermark; state is kept in RocksDB
instead of on the heap. Each job writes its micro-batches idempotently, which together
with Spark's checkpointing gives exactly-once output across restarts.
"""
