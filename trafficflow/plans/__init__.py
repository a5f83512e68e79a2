"""Batch jobs that write tables: partitioned stores, incremental merges, validation."""
