"""Helpers for computing per-document decisions on a narrow projection and joining them back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.hashing import fingerprint
from clickwake.functions.names import quoted
from clickwake.plans.groups import fits_broadcast, shuffled, with_group_stats
from clickwake.plans.reuse import materialized


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a 16-byte surrogate key from id and content, which distinguishes rows even with null or duplicate ids."""
    return F.struct(
        F.xxhash64(column(id_column)).alias("id"),
        fingerprint(content_columns).alias("content"),
    )


def mark_group_representative(df: DataFrame, group_column: str) -> DataFrame:
    """Add `group_size`, `keep_id` and `kept` to rows with `id` and `row_key`. Each group keeps its smallest id, nulls last."""
    sort_key = F.struct(F.isnull("id").alias("lacks_id"), "id", "row_key")
    return (
        with_group_stats(df, [group_column], "row_key", keeper=sort_key)
        .withColumns(
            {
                "keep_id": F.col("keeper.id"),
                "kept": F.col("keeper.row_key") == F.col("row_key"),
            }
        )
        .drop("keeper")
    )


def join_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join `df` to a materialized table on its `row_key`. `df` is shuffled only if that table is too large to broadcast."""
    name = unique_column_name(df, "row_key")
    lookup_df = lookup_df.withColumnRenamed("row_key", name)
    lookup_df = (
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else shuffled(lookup_df)
    )
    return df.join(lookup_df, key == F.col(name), how).drop(name)


def filter_kept_rows(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is marked `kept` in `decisions`, deduplicated by key."""
    key_counts = decisions.groupBy("row_key", "kept").count()
    affected_keys = materialized(
        key_counts.where("count > 1 OR NOT kept").drop("count"), "dropped"
    )
    unaffected_docs = join_by_key(
        docs, key, affected_keys.select("row_key"), "left_anti"
    )
    duplicate_keys = affected_keys.where("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    row_struct = F.struct("*")
    deduplicated = join_by_key(docs, key, duplicate_keys, "left_semi").select(
        key.alias("row_key"), row_struct.alias("row")
    )
    deduplicated = deduplicated.groupBy("row_key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))
