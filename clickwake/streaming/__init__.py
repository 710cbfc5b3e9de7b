"""Structured Streaming jobs. Each job starts a query and returns it.

Spark replays the last micro-batch after a failure, and table writes are idempotent: a table skips
any batch it has already committed. A job that writes to several tables can therefore recover from a
failure between any two writes, provided it updates each table only after writing everything derived
from that table's previous contents.
"""
