"""Reconstruct a keyed table's history from a snapshot and its CDC log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.changes import explode_row_changes
from clickwake.functions.names import quoted
from clickwake.operators.events import filter_after_position, to_key_changes
from clickwake.plans.ordered import KeyedOrder


def position_at(
    events: DataFrame, timestamp: datetime, commit_time_col: str = "committed_at"
) -> int | None:
    """Return the latest log position committed at or before `timestamp`, or None if there is none."""
    return (
        events.where(
            f"{quoted(commit_time_col)} <= TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        )
        .agg(F.max("seq"))
        .first()[0]
    )


@dataclass(frozen=True)
class Timeline:
    """A table snapshot taken at log position `position`, with valid events from before and after it.

    Event images have the same columns as the snapshot. Events may be out of order or duplicated.
    """

    snapshot: DataFrame
    position: int
    events: DataFrame
    key: Sequence[str]

    @property
    def row(self) -> str:
        """SQL that packs a table row into a struct comparable with the event images."""
        return f"struct({', '.join(map(quoted, self.events.schema['after'].dataType.names))})"

    def rows_at(self, position: int | None = None) -> DataFrame:
        """Roll the snapshot forward to `position`, which defaults to the end of the log.

        The snapshot is never rolled back: a position before it returns the snapshot unchanged.
        """
        post_snapshot_changes = self._later_changes()
        changes = self._from_snapshot_on(
            post_snapshot_changes
            if position is None
            else post_snapshot_changes.where(F.col("seq") <= position)
        )
        return _unnest_existing_rows(
            changes.groupBy(*self.key).agg(F.max_by("after", "seq").alias("row"))
        )

    def rows_before_log(self) -> DataFrame:
        """Roll the snapshot back to the table's state at the start of the log.

        Undoing events one by one would restore each key to the before image of its earliest event,
        so only that event is used.
        """
        changes_to_undo = to_key_changes(
            self.events.where(F.col("seq") <= self.position), self.key
        )
        before_images = changes_to_undo.selectExpr(
            *self._key, "seq", "false AS is_snapshot", "before AS row"
        )
        snapshot_rows = self._snapshot_changes().selectExpr(
            *self._key, "seq", "true AS is_snapshot", "after AS row"
        )
        earliest_row = F.expr("min_by(row, struct(seq, is_snapshot)) AS row")
        return _unnest_existing_rows(
            before_images.union(snapshot_rows).groupBy(*self.key).agg(earliest_row)
        )

    def with_deleted_rows(self) -> DataFrame:
        """Return each key's latest values, `deleted` flag and `last_seq`, including keys deleted since the snapshot."""
        write_seq_sql = "IF(after IS NULL, NULL, seq)"
        changes = self._from_snapshot_on(self._later_changes())
        latest_rows = changes.groupBy(*self.key).agg(
            F.expr(f"max_by(after, {write_seq_sql}) AS row"),
            F.expr(f"max(seq) > max({write_seq_sql}) AS deleted"),
            F.expr("max(seq) AS last_seq"),
        )
        return _unnest_existing_rows(latest_rows, "deleted", "last_seq")

    def history(self) -> DataFrame:
        """Return every row version (SCD Type 2), valid from `from_seq` until `to_seq`, which is null if current."""
        versions = self._in_order(self._later_changes().drop("before")).where(
            "after IS NOT NULL"
        )
        value_exprs = (
            f"after.{quoted(name)}"
            for name in self.snapshot.columns
            if name not in self.key
        )
        return versions.selectExpr(
            *self._key, "seq AS from_seq", "following.seq AS to_seq", *value_exprs
        )

    def true_changelog(self) -> DataFrame:
        """Return the post-snapshot changelog, with before images taken from table state instead of the log."""
        changes = self._with_held_row(self._later_changes().drop("before"))
        return changes.select("seq", explode_row_changes("held", "after")).select(
            "op", "seq", "image.*"
        )

    def contradictions(self) -> DataFrame:
        """Return events that conflict with the preceding table state, which suggests lost changes.

        `finding` is `missing_row` if the target row doesn't exist, `stale_before` if its values
        differ from the event's before image, and `id_taken` if a new row's key already exists.
        """
        finding_expr = """
            CASE WHEN before IS NULL THEN 'id_taken'
                 WHEN held IS NULL THEN 'missing_row'
                 ELSE 'stale_before' END AS finding"""
        changes = self._with_held_row(self._later_changes())
        return changes.where("NOT before <=> held").selectExpr(
            "seq", finding_expr, *self._key
        )

    @property
    def _key(self) -> list[str]:
        return [quoted(name) for name in self.key]

    def _snapshot_changes(self) -> DataFrame:
        """Return the snapshot rows as writes at the snapshot position."""
        return self.snapshot.selectExpr(
            *self._key, f"{self.position:d}L AS seq", f"{self.row} AS after"
        )

    def _later_changes(self) -> DataFrame:
        return to_key_changes(
            filter_after_position(self.events, self.position), self.key
        )

    def _from_snapshot_on(self, changes: DataFrame) -> DataFrame:
        return changes.unionByName(self._snapshot_changes(), allowMissingColumns=True)

    def _in_order(self, changes: DataFrame, *columns: str) -> DataFrame:
        """Union the snapshot with deduplicated post-snapshot changes, adding `previous` and `following` per key."""
        order = KeyedOrder.balanced_for(changes, self.key, "seq")
        return order.neighbours(self._from_snapshot_on(changes.distinct()), *columns)

    def _with_held_row(self, changes: DataFrame) -> DataFrame:
        """Deduplicate post-snapshot changes and add `held`, the key's row immediately before each change."""
        return filter_after_position(
            self._in_order(changes, "after"), self.position
        ).withColumn("held", F.col("previous.after"))


def _unnest_existing_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.where("row IS NOT NULL").select("row.*", *extra_cols)
