"""Skew-tolerant group aggregations and joins, for data where one group may hold a third of all rows.

Rows are salted using a column that varies within their group. Only one row per group and salt is
shuffled by the group key alone, so that shuffle sends a task at most one row per salt for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.functions.names import quoted
from clickwake.plans.matching import BYTES_PER_KEY
from clickwake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20


def shuffled(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use when both sides grow with the data.

    Spark estimates size from compressed files and ignores the rows that `explode` adds. A side
    estimated at a few megabytes may therefore need hundreds in a single process.
    """
    return table.hint("merge")


def _with_salt(df: DataFrame, salt_source_col: str) -> DataFrame:
    return df.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(salt_source_col), F.lit(get_shuffle_partitions(df.sparkSession))
        ),
    )


def with_group_stats(
    df: DataFrame, key: Sequence[str], salt_source_col: str, **min_cols: Column
) -> DataFrame:
    """Add `group_size` and, for each `name=column`, the group's minimum value. The key must not be null."""
    salted = _with_salt(df, salt_source_col)
    group_window = Window.partitionBy(*key)
    partial_stats = salted.groupBy(*key, "_salt").agg(
        F.count("*").alias("group_size"),
        *(F.min(column).alias(name) for name, column in min_cols.items()),
    )
    group_stats = partial_stats.withColumns(
        {
            "group_size": F.sum("group_size").over(group_window),
            **{name: F.min(name).over(group_window) for name in min_cols},
        }
    )
    return salted.join(shuffled(group_stats), [*key, "_salt"]).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. This scans it, so it should be stored or cached."""
    size_bytes = F.sum(F.octet_length(F.struct("*").cast("string")) + BYTES_PER_KEY)
    return (table.select(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def join_lookup_table(
    df: DataFrame, table: DataFrame, key: str, salt_source_col: str
) -> DataFrame:
    """Left-join a stored table with one row per key, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, "left")
    salted = _with_salt(df, salt_source_col)
    salted_lookup = salted.select(key, "_salt").distinct().join(shuffled(table), key)
    return salted.join(shuffled(salted_lookup), [key, "_salt"], "left").drop("_salt")


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the greatest row per key, comparing the non-key columns in order with nulls lowest."""
    value_struct = F.struct(*(quoted(name) for name in df.columns if name not in key))
    max_per_key = df.groupBy(*map(quoted, key)).agg(
        F.max(value_struct).alias("_others")
    )
    return max_per_key.select("*", "_others.*").select(*map(quoted, df.columns))
