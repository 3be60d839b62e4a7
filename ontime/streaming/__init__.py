"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Polls and records can arrive days late and must not be dropped, so the jobs use no watermark. Rows are stored in
warehouse tables partitioned by day, and Spark's state store tracks the days on which each link was seen. A
micro-batch therefore reads only the partitions for its own links, appends new rows, and rewrites a partition only
if one of its rows changed. Batches are idempotent, and results do not depend on batch order or boundaries.
"""
