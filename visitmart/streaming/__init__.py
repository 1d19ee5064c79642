"""Structured Streaming jobs that update tables incrementally as deliveries land.

Records can arrive months late and must still be counted, so jobs cannot use watermarks to evict state.
Jobs that need to track every record store the keys in a partitioned Parquet table and read only the
partitions that a micro-batch touches. This costs a few bytes per key and avoids scanning inactive months.
A streaming ``dropDuplicates`` would instead reload all keys on every restart, and would send all
duplicates of a record to one task, since it does no partial aggregation before the shuffle.
"""
