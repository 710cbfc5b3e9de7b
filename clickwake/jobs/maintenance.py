"""One-off batch jobs for table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.settings import (
    REPLICATION_SETTING_KEYS,
    Settings,
    validate_setting_keys,
    open_quarantine,
    open_source,
    open_target,
)
from clickwake.operators.binding import insert
from clickwake.operators.events import compact_events
from clickwake.operators.reconcile import diff_tables
from clickwake.operators.relational import select, where, where_equal
from clickwake.operators.screening import validate_keys, quarantine_invalid_rows
from clickwake.plans.groups import deduplicate_by_key
from clickwake.plans.reuse import materialized
from clickwake.tables import Batch, Sink, Table


class RepairVerificationError(RuntimeError):
    """Raised when the target still differs after a repair, which means the source changed concurrently."""


def select_matching_values(
    spark: SparkSession, table_name: str, column: str, value: object
) -> DataFrame:
    """Select `column` from a registered table, keeping the rows where it exactly equals `value`."""
    return where_equal(select(spark.table(table_name), column), column, value)


def write_back(
    table: Table, column: str, value: object, batch: Batch | None = None
) -> None:
    """For each row where `column` equals `value`, append a row with only that column populated.

    The new rows are committed atomically, so the query never reads its own output.
    """
    table.declare()
    insert(
        table.name,
        select_matching_values(table.spark, table.name, column, value),
        [column],
        batch=batch,
    )


def apply_event_batch(target: Table, events_df: DataFrame, quarantine: Sink) -> None:
    """Atomically merge a batch of validated CDC events into a keyed table."""
    target.merge(
        compact_events(quarantine_invalid_rows(events_df, quarantine), target.key)
    )


def repair(target: Table, source_df: DataFrame, null_keys: bool = True) -> DataFrame:
    """Reconcile the target with its source using minimal changes, verify the result, and return the changes.

    `null_keys` indicates whether source keys may contain nulls, as in `diff_tables`.
    """
    changes_df = materialized(
        diff_tables(target.read(), source_df, target.key, null_keys), "repair"
    )
    target.merge(
        changes_df.where("op <> '-U'").selectExpr("*", "op = '-D' AS _deleted")
    )
    if not diff_tables(target.read(), source_df, target.key, null_keys).isEmpty():
        raise RepairVerificationError(
            f"table {target.name} still differs from its source"
        )
    return changes_df


def _open_source_and_target(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, Table]:
    validate_setting_keys(
        settings, {"columns", "key", "source", "target"}, REPLICATION_SETTING_KEYS
    )
    schema, key = settings["columns"], settings["key"]
    source_df = open_source(spark, "source", schema, settings["source"], key).read()
    return where(source_df, settings.get("where", "true")), open_target(
        spark, "target", schema, settings["target"], key
    )


def run_copy(spark: SparkSession, settings: Settings) -> None:
    """Read `source` once and upsert it into `target` using `insert`. Rows that exist only in the target are kept."""
    source_df, target = _open_source_and_target(spark, settings)
    insert(
        target, source_df, quarantine=open_quarantine(spark, settings.get("quarantine"))
    )


def run_repair(spark: SparkSession, settings: Settings) -> DataFrame:
    """Sync `target` to exactly the rows `run_copy` would load from `source`, and return the applied changes."""
    source_df, target = _open_source_and_target(spark, settings)
    valid_df = quarantine_invalid_rows(
        validate_keys(source_df, target.key),
        open_quarantine(spark, settings.get("quarantine")),
    )
    return repair(target, deduplicate_by_key(valid_df, target.key), null_keys=False)
