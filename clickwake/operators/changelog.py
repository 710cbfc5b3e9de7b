"""Convert tables to changelogs, re-encode changelogs, and materialize them back into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.functions.changes import (
    is_addition,
    is_valid_op,
    op_sort_order,
    change_sign,
)
from clickwake.functions.names import quoted
from clickwake.operators.relational import select
from clickwake.plans.repeat import repeat_rows
from clickwake.plans.skew import has_hot_key


def is_changelog(df: DataFrame) -> bool:
    return {"op", "seq"} <= set(df.columns)


def get_data_columns(changes: DataFrame) -> list[str]:
    """Return the changelog's column names, excluding the `op` and `seq` metadata columns."""
    return [name for name in changes.columns if name not in ("op", "seq")]


def as_inserts(df: DataFrame, seq: Column | None = None) -> DataFrame:
    """Convert a table to an insert-only changelog. By default, each row gets a unique sequence number."""
    seq_col = F.monotonically_increasing_id() if seq is None else seq.cast("bigint")
    return df.select(F.lit("+I").alias("op"), seq_col.alias("seq"), "*")


def extract_inserted_rows(changes: DataFrame) -> DataFrame:
    """Return the data rows of an insert-only changelog. Any other operation fails the job."""
    error_sql = "raise_error(concat('an insert-only stream cannot carry the change ', coalesce(op, 'null')))"
    return changes.where(f"IF(op = '+I', true, {error_sql})").drop("op", "seq")


def project(changes: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns from a changelog, preserving `op` and `seq`."""
    return select(changes, "op", "seq", *columns)


def to_retract_stream(changes: DataFrame) -> DataFrame:
    """Replace `op` with an `is_add` flag, for consumers that only support additions and retractions."""
    return changes.select(is_addition().alias("is_add"), "*").drop("op")


def validate_changes(changes: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Add a `_reason` column that flags changes with an unknown `op`, a null `seq` or a null key."""
    has_null_key = F.expr(
        " OR ".join(f"{quoted(name)} IS NULL" for name in key) or "false"
    )
    reason = (
        F.when(~is_valid_op(), "bad_op")
        .when(F.isnull("seq"), "bad_seq")
        .when(has_null_key, "bad_key")
    )
    return changes.withColumn("_reason", reason)


def materialize(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize a changelog with a unique key, keeping each key's latest change if it is an addition.

    An unpaired `-U` deletes its row, which is required when an update changes the row's key.
    """
    columns = get_data_columns(changes)
    added_row = F.when(is_addition(), F.struct(*columns))
    latest_df = changes.groupBy(*key).agg(
        F.max_by(added_row, F.struct("seq", op_sort_order())).alias("row")
    )
    return latest_df.where("row IS NOT NULL").select("row.*")


def _balance() -> Column:
    return F.sum(change_sign()).alias("_balance")


def compute_row_balances(
    changes: DataFrame, earlier: DataFrame | None = None, presorted: bool = False
) -> DataFrame:
    """Compute each distinct row's `_balance` (additions minus retractions) and when it was last added.

    `_added` is the `seq` of the latest addition, and `_updated` equals it if that addition is a `+U`.
    `earlier` balances are merged in the same shuffle by `merge_row_balances`. Without them, changes
    that are `presorted` by row use sort-based aggregation, which avoids a hash table.
    """
    added_seq = F.when(is_addition(), F.col("seq")).alias("_added")
    updated_seq = F.expr("IF(op = '+U', seq, NULL) AS _updated")
    deltas_df = changes.select(
        *get_data_columns(changes),
        change_sign().alias("_balance"),
        added_seq,
        updated_seq,
    )
    return (
        _aggregate_balances(deltas_df, presorted=presorted)
        if earlier is None
        else merge_row_balances(earlier, deltas_df)
    )


def _get_balance_key_columns(balances: DataFrame) -> list[str]:
    return [
        name
        for name in balances.columns
        if name not in ("_balance", "_added", "_updated", "_changed")
    ]


def _aggregate_balances(
    balances: DataFrame, *extra_aggs: Column, presorted: bool = False
) -> DataFrame:
    # Spark uses sort-based aggregation for max(struct) and hash aggregation for max of primitive columns.
    latest_sql = (
        "max(struct(_added, _updated))"
        if presorted
        else "struct(max(_added) AS _added, max(_updated) AS _updated)"
    )
    aggs = F.expr("sum(_balance) AS _balance"), F.expr(f"{latest_sql} AS _last")
    return (
        balances.groupBy(*_get_balance_key_columns(balances))
        .agg(*aggs, *extra_aggs)
        .select("*", "_last.*")
        .drop("_last")
    )


def merge_row_balances(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge both inputs into one balance per distinct row. `_changed` is true for rows present in `later`."""
    combined_df = earlier.withColumn("_changed", F.lit(False)).unionByName(
        later.withColumn("_changed", F.lit(True))
    )
    return _aggregate_balances(combined_df, F.bool_or("_changed").alias("_changed"))


def get_latest_live_rows(balances: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's most recently added live row. Ties prefer `+U` over `+I`, then the greater row."""
    row = F.struct(*_get_balance_key_columns(balances)).alias("row")
    latest = F.max(F.struct("_added", F.expr("_added <=> _updated"), row))
    return (
        balances.where("_balance > 0")
        .groupBy(*key)
        .agg(latest.alias("newest"))
        .select("newest.row.*")
    )


def _distinct_by_key(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate changes, partitioning by key and sorting by row so that grouping by either needs no shuffle."""
    row_window = Window.partitionBy(*get_data_columns(changes)).orderBy("seq", "op")
    # Duplicates share a rank, which equals the row number only for the first occurrence.
    is_first = F.rank().over(row_window) == F.row_number().over(row_window)
    return (
        changes.repartition(*key)
        .withColumn("_first", is_first)
        .where("_first")
        .drop("_first")
    )


def materialize_latest_live(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize a keyed table from a source with non-unique keys, keeping each key's latest live row.

    Deleting the newer of two rows with the same key restores the older one. Duplicate changes count once.

    Changes are shuffled once, by key. To handle skew, hot keys are detected by an initial scan, and their
    changes are instead spread across all tasks and aggregated in stages. Both paths give the same result.
    """
    is_hot = has_hot_key(changes, key)
    non_skewed_df = changes if is_hot is None else changes.where(~is_hot)
    latest_df = get_latest_live_rows(
        compute_row_balances(_distinct_by_key(non_skewed_df, key), presorted=True), key
    )
    return (
        latest_df
        if is_hot is None
        else latest_df.union(
            get_latest_live_rows(
                compute_row_balances(changes.where(is_hot).distinct()), key
            )
        )
    )


def materialize_keyless(changes: DataFrame) -> DataFrame:
    """Materialize a keyless table, emitting each row once per unretracted addition. Duplicate changes count once."""
    return repeat_rows(
        changes.distinct().groupBy(*get_data_columns(changes)).agg(_balance()),
        "_balance",
    )
