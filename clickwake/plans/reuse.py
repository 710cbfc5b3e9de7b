"""Caching and materialization helpers that avoid recomputing a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from clickwake.storage import create_temp_folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialized(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing to shared storage. The files survive executor loss but not application exit."""
    path = f"{create_temp_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed through an expensive projection.

    A pushed-down filter re-evaluates the expression behind each column it references. Filters on a
    generator's output are never pushed past it, and an identity generator has negligible overhead.
    """
    return rows.selectExpr("inline(array(struct(*)))")
