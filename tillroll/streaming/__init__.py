"""Streaming jobs that maintain tables from orders, order lines and customer changes.

Rows can arrive weeks late or be duplicated and must still be counted exactly once, so state cannot be
evicted by a watermark. Job state is therefore kept in Parquet tables instead of the executors' state
stores. Each micro-batch runs as a regular batch job, with partial aggregation and skew handling. It reads
the tables as of the previous batch and writes under its own batch ID, so replays are idempotent.
"""
