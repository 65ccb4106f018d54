"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data must never be dropped, so watermarks cannot be used to evict entries from Spark's state
store. The jobs keep their state in partitioned Parquet tables instead, and each micro-batch
accesses only the partitions that its rows belong to.
"""
