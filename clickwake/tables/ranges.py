"""Build predicates that split a database table into balanced partitions for parallel JDBC reads.

Spark's built-in JDBC partitioning divides a column's range evenly, which leaves most tasks
idle when ids are skewed into distant clusters. Instead, the database computes a histogram
of the column, and only oversized buckets are split further.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from clickwake.tables.database import Connection, Database

BUCKETS_PER_SPLIT = 64


class _HistogramBucket(NamedTuple):
    low: int
    high: int
    rows: int


def _split_bucket(
    connection: Connection, table: str, column: str, bucket: _HistogramBucket
) -> list[_HistogramBucket]:
    stride = (bucket.high - bucket.low) // BUCKETS_PER_SPLIT + 1
    upper_bounds = range(bucket.low + stride, bucket.high + 1, stride)
    when_clauses = " ".join(
        f"WHEN {column} < {bound} THEN {index}"
        for index, bound in enumerate(upper_bounds)
    )
    bucket_stats = connection.integers(f"""SELECT MIN(v), MAX(v), COUNT(*)
            FROM (SELECT {column} AS v, CASE {when_clauses} ELSE -1 END AS cell
                  FROM {table} WHERE {column} BETWEEN {bucket.low} AND {bucket.high}) cells
            GROUP BY cell""")
    return [_HistogramBucket(*row) for row in bucket_stats]


def build_balanced_predicates(
    connection: Connection,
    table: str,
    column: str,
    num_partitions: int,
    text_columns: Sequence[str] = (),
) -> list[str]:
    """Return up to `num_partitions` predicates on an integer column. Every row matches exactly one.

    A skewed value (or null) with enough rows for several partitions is split by the total length of `text_columns`.
    """
    [(*column_stats, total_rows)] = connection.integers(
        f"SELECT MIN({column}), MAX({column}), COUNT({column}), COUNT(*) FROM {table}"
    )
    buckets, pending = [], (
        [root_bucket] if (root_bucket := _HistogramBucket(*column_stats)).rows else []
    )
    while pending:
        bucket = pending.pop()
        if 2 * num_partitions * bucket.rows > total_rows and bucket.low < bucket.high:
            pending += _split_bucket(connection, table, column, bucket)
        else:
            buckets.append(bucket)

    lower_bounds = {0: root_bucket.low}
    cumulative_rows = 0
    for bucket in sorted(buckets):
        lower_bounds.setdefault(
            cumulative_rows * num_partitions // total_rows, bucket.low
        )
        cumulative_rows += bucket.rows
    length_expr = " + ".join(
        f"COALESCE(LENGTH({text_column}), 0)" for text_column in text_columns
    )
    split_counts = (
        end - start if text_columns else 1
        for start, end in pairwise([*lower_bounds, num_partitions])
    )
    return [
        (
            f"({predicate}) AND MOD({length_expr}, {num_splits}) = {remainder}"
            if num_splits > 1
            else predicate
        )
        for predicate, num_splits in zip(
            _build_range_predicates(column, [*lower_bounds.values()][1:]), split_counts
        )
        for remainder in range(num_splits)
    ]


def build_digest_predicates(column: str, num_partitions: int) -> list[str]:
    """Return equal-width range predicates on a column of hex digests, which are uniformly distributed."""
    return _build_range_predicates(
        column,
        [
            f"'{0x10000 * index // num_partitions:04x}'"
            for index in range(1, num_partitions)
        ],
    )


def build_text_predicates(
    database: Database,
    connection: Connection,
    table: str,
    column: str,
    num_partitions: int,
) -> list[str]:
    """Return range predicates on an indexed text column. Boundaries are value prefixes that are safe to quote."""
    [(row_count,)] = connection.integers(f"SELECT COUNT({column}) FROM {table}")
    sorted_query = (
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
    )
    offset_clauses = (
        database.row_after(row_count * index // num_partitions)
        for index in range(1, num_partitions)
    )
    results = (
        connection.texts(f"{sorted_query} {clause}") for clause in offset_clauses
    )
    prefixes = dict.fromkeys(
        re.match(r"[\w ./:=?@-]*", value)[0]
        for result in results
        for (value,) in result
    )
    return _build_range_predicates(column, [f"'{prefix}'" for prefix in prefixes])


def _build_range_predicates(column: str, boundaries: Sequence[object]) -> list[str]:
    """Assign each row to the first boundary above it, so no row is lost or duplicated under any collation."""
    lower_conditions = [f"{column} >= {boundary}" for boundary in boundaries]
    predicates = [
        " AND ".join([*lower_conditions[:index], f"{column} < {boundary}"])
        for index, boundary in enumerate(boundaries)
    ]
    return [
        *predicates,
        f"{' AND '.join(lower_conditions) or '1 = 1'} OR {column} IS NULL",
    ]
