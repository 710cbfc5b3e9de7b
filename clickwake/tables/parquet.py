"""Tables backed by Parquet files on shared storage."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwake.functions.changes import explode_row_changes
from clickwake.plans.matching import null_safe_join_on_keys, filter_by_keys
from clickwake.tables.base import ACTION_COLUMNS, Batch, Relation, Table
from clickwake.tables.journal import Journal, Part

ScanFilter = Callable[[DataFrame], DataFrame]


class ParquetFiles(Relation):
    """A read-only relation over existing Parquet files."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str | StructType,
        path: str,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, name, columns, key)
        self.path = path

    def read(self) -> DataFrame:
        return self._conformed(self.spark.read.parquet(self.path))


class ParquetTable(Table):
    """A merge-on-read table stored as a journal of Parquet files.

    A merge only appends its actions, so its cost scales with the batch rather than the table. Reads
    resolve the effective action for each key merged since the last full compaction and pass all
    other rows through unchanged. `flush_rows` sets the maximum number of rows per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str | StructType,
        path: str,
        key: Sequence[str] = (),
        flush_rows: int | None = None,
    ):
        super().__init__(spark, name, columns, key)
        storage_schema = StructType(list(self.schema))
        if self.key:
            for column, (data_type, _) in ACTION_COLUMNS.items():
                storage_schema.add(column, data_type)
            # Compaction may retain two actions per key; this flag marks the effective one.
            storage_schema.add("_wins", "boolean")
        self.journal = Journal(
            spark,
            path,
            storage_schema,
            options={"maxRecordsPerFile": flush_rows} if flush_rows else None,
            combine=self._compacted if self.key else None,
            layout=[
                *(field.simpleString() for field in self.schema),
                f"key {self.key}",
            ],
        )

    def read(self) -> DataFrame:
        return self._live(self._resolved(self.journal.parts()))

    def lookup(self, keys_df: DataFrame, recent: Column | None = None) -> DataFrame:
        return self._live(self._stored_for(keys_df, recent))

    def changes_from(self, actions_df: DataFrame) -> DataFrame:
        """Return the changelog that merging `actions_df` would produce, as `op` plus the row's columns."""

        def select_versions(df: DataFrame, alias: str) -> DataFrame:
            row = F.when(F.expr("_deleted IS NOT TRUE"), F.struct(*self.columns))
            version = F.struct(row.alias("row"), "_seq", "_tie")
            return df.select(F.struct(*self.key).alias("_key"), version.alias(alias))

        new_df = select_versions(self._completed(actions_df), "new")
        old_df = select_versions(self._stored_for(actions_df.select(*self.key)), "old")
        is_applicable = "new._seq IS NULL OR old._seq IS NULL OR (new._seq, new._tie) >= (old._seq, old._tie)"
        changes_df = (
            new_df.join(old_df, "_key", "left")
            .where(is_applicable)
            .select(explode_row_changes("old.row", "new.row"))
        )
        return changes_df.select("op", "image.*")

    def has(self, batch: Batch) -> bool:
        return self.journal.has(batch)

    def load_files(self, path: str) -> None:
        """Register existing Parquet files in place, or copy their rows if types differ or keys are duplicated."""
        source_df = self.spark.read.parquet(path)
        types_match = {(f.name, f.dataType) for f in self.schema} <= {
            (f.name, f.dataType) for f in source_df.schema
        }
        if types_match and (
            not self.key
            or source_df.select(self.key).distinct().count() == source_df.count()
        ):
            self.journal.adopt(path)
            self._refresh_name()
        else:
            self.put(source_df)

    def compact(self, settled: int | None = None) -> None:
        """Rewrite the table as a single part so that reads need no shuffle.

        Tombstones are retained so that a late change cannot restore a deleted key. If no more changes
        can arrive at or below some sequence number, pass it as `settled` to purge the tombstones up to it.
        """
        retain_condition = (
            "true"
            if settled is None
            else f"_deleted IS NOT TRUE OR _seq > {settled:d}L"
        )
        self.journal.compact(keep=retain_condition)

    def _write(self, df: DataFrame, batch: Batch | None) -> None:
        self.journal.append(df, batch)

    def _live(self, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.where("_deleted IS NOT TRUE") if self.key else stored_df
        ).select(self.columns)

    def _stored_for(
        self, keys_df: DataFrame, recent: Column | None = None
    ) -> DataFrame:
        parts = self.journal.parts()
        size_bytes = sum(part.size for part in parts)
        return self._resolved(
            parts,
            lambda df: filter_by_keys(
                df if recent is None else df.where(recent), keys_df, size_bytes
            ),
        )

    def _resolved(
        self, parts: Sequence[Part], scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        """Return each key's effective action and highest sequence number, or all rows if the table has no key."""
        if len(parts) <= 1 or not self.key:
            return (
                scan_filter(self.journal.read(parts))
                if scan_filter and parts
                else self.journal.read(parts)
            )
        base_df, *delta_dfs = self._numbered(parts)
        updates_df = functools.reduce(DataFrame.union, delta_dfs)
        if scan_filter:
            return self._winners(scan_filter(base_df.union(updates_df)))
        updated_keys_df = updates_df.select(*self.key)
        # A base row can only take precedence over a newer action if it has a sequence number.
        resolved_df = self._winners(
            null_safe_join_on_keys(
                base_df.where("_seq IS NOT NULL"), updated_keys_df, "left_semi"
            ).union(updates_df)
        )
        return (
            null_safe_join_on_keys(base_df, updated_keys_df, "left_anti")
            .select(resolved_df.columns)
            .union(resolved_df)
        )

    def _numbered(self, parts: Sequence[Part]) -> list[DataFrame]:
        return [
            self.journal.read([part]).selectExpr(
                "*", f"{2 * index} + IF(_wins, 1, 0) AS _turn"
            )
            for index, part in enumerate(parts)
        ]

    def _winners(self, actions_df: DataFrame) -> DataFrame:
        effective_df = self._contenders(actions_df).where("_wins")
        return effective_df.select(
            *self.columns, "_deleted", "_furthest._seq", "_furthest._tie"
        )

    def _contenders(self, actions_df: DataFrame) -> DataFrame:
        """Return each key's highest-sequence action and last unsequenced action; `_wins` marks the one written later."""
        # A key has at most two actions per part, so this window is not skewed.
        key_window = Window.partitionBy(*self.key)
        max_sequenced = F.expr(
            "max(IF(_seq IS NULL, NULL, struct(_seq, _tie, _turn)))"
        ).over(key_window)
        last_unsequenced = F.expr("max(IF(_seq IS NULL, _turn, NULL))").over(key_window)
        return (
            actions_df.withColumns(
                {"_furthest": max_sequenced, "_unplaced": last_unsequenced}
            )
            .where("_turn IN (_furthest._turn, _unplaced)")
            .withColumn("_wins", F.expr("_turn = greatest(_furthest._turn, _unplaced)"))
        )

    def _compacted(self, parts: Sequence[Part]) -> DataFrame:
        if parts == self.journal.parts():
            # Full compaction leaves no older rows to mask, so a tombstone is only needed for its sequence number.
            return self._resolved(parts).where(
                "_deleted IS NOT TRUE OR _seq IS NOT NULL"
            )
        # An older part may hold a higher sequence number, so both candidate actions must be retained.
        actions_df = functools.reduce(DataFrame.union, self._numbered(parts))
        return self._contenders(actions_df).select(
            *self.columns, *ACTION_COLUMNS, "_wins"
        )
