"""Detect hot keys that have too many rows to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.session import get_shuffle_partitions

# Sketch counters per candidate hot key, enough to keep the error below half of a hot key's row count.
COUNTERS_PER_KEY = 8
# Upper limit accepted by `approx_top_k`.
MAX_COUNTERS = 1_000_000


def has_hot_key(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that would fill over half a shuffle partition, or None if there are none.

    The keys are scanned once into a sketch whose size is independent of key cardinality.
    """
    max_hot_keys = min(
        2 * get_shuffle_partitions(df.sparkSession), MAX_COUNTERS // COUNTERS_PER_KEY
    )
    key_hash = F.xxhash64(*key)
    top_k_sql = (
        f"approx_top_k(_hash, {max_hot_keys}, {COUNTERS_PER_KEY * max_hot_keys})"
    )
    row_count, top_hashes = (
        df.select(key_hash.alias("_hash")).selectExpr("count(*)", top_k_sql).first()
    )
    hot_hashes = [
        hash_value
        for hash_value, count in top_hashes
        if count * max_hot_keys > row_count
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
