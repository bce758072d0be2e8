"""Batch jobs that read and write persisted tables: the four pipeline stages and incremental updates from the feed."""
