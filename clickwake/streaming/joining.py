"""Streaming job that incrementally maintains a join of two tables from a shared CDC log."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.counts import net_counts, drop_url_text
from clickwake.operators.decoding import decode_events
from clickwake.operators.events import compact_events
from clickwake.operators.screening import filter_valid, quarantine_invalid_rows
from clickwake.plans.groups import join_lookup_table
from clickwake.plans.matching import filter_by_keys
from clickwake.plans.reuse import cached
from clickwake.streaming.counting import NET_COUNT_COLUMNS
from clickwake.streaming.progress import JobCheckpoint
from clickwake.streaming.state import compute_updated_totals, build_replace_actions
from clickwake.tables import Batch, Sink, Table


class CdcTable(NamedTuple):
    """A source table in a shared CDC log."""

    database: str
    name: str
    columns: str
    key: Sequence[str]

    def events(self, raw_df: DataFrame) -> DataFrame:
        return decode_events(raw_df, self.columns, self.key, self.name, self.database)


def maintain_owner_counts_join(
    raw_df: DataFrame,
    clicks_table: CdcTable,
    owned_table: CdcTable,
    owner_col: str,
    target: Table,
    quarantine: Sink,
    checkpoint: JobCheckpoint,
    tiebreaker_col: str | None = None,
) -> StreamingQuery:
    """Maintain `owned_table` joined on `owner_col` to each owner's `url_count` in `clicks_table`.

    Rows with a null owner get a count of 0. Each micro-batch rewrites the rows that changed and the
    rows whose owner's count changed. `tiebreaker_col` is a column of `raw_df` that orders events
    with the same log position.
    """
    clicks_replica = checkpoint.state_table(
        "clicks", clicks_table.columns, clicks_table.key
    )
    owned_replica = checkpoint.state_table(
        "owned", owned_table.columns, owned_table.key
    )
    counts_table = checkpoint.state_table("counts", NET_COUNT_COLUMNS, ["user_name"])

    def refresh_join(
        changed_keys_df: DataFrame, changed_owners_df: DataFrame, batch: Batch
    ) -> None:
        stale_df = (
            owned_replica.lookup(changed_keys_df)
            .union(
                filter_by_keys(owned_replica.read(), changed_owners_df.toDF(owner_col))
            )
            .distinct()
        )
        with cached(stale_df):
            counts_df = counts_table.lookup(
                stale_df.select(stale_df[owner_col].alias("user_name")).distinct()
            )
            with cached(
                counts_df.select(F.col("user_name").alias(owner_col), "url_count")
            ) as owner_counts_df:
                joined_df = join_lookup_table(
                    stale_df, owner_counts_df, owner_col, owned_table.key[0]
                ).fillna({"url_count": 0})
                target.merge(build_replace_actions(changed_keys_df, joined_df), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if clicks_replica.has(batch):
            return
        with cached(clicks_table.events(batch_df)) as click_events_df, cached(
            owned_table.events(batch_df)
        ) as owned_events_df:
            # Records with no identifiable source table appear in both DataFrames; quarantine them only once.
            owned_only_df = owned_events_df.where(
                "_reason NOT IN ('bad_json', 'no_source')"
            )
            quarantine_cols = [*raw_df.columns, "_reason"]
            quarantine_invalid_rows(
                click_events_df.select(quarantine_cols).union(
                    owned_only_df.select(quarantine_cols)
                ),
                quarantine,
                batch,
            )
            owned_actions_df = compact_events(
                filter_valid(owned_events_df), owned_table.key, tiebreaker_col
            )
            owned_replica.merge(owned_actions_df, batch)
            with cached(
                drop_url_text(
                    compact_events(
                        filter_valid(click_events_df), clicks_table.key, tiebreaker_col
                    )
                )
            ) as click_actions_df:
                with cached(
                    net_counts(clicks_replica.changes_from(click_actions_df))
                ) as increments_df:
                    counts_table.merge(
                        compute_updated_totals(counts_table, increments_df).selectExpr(
                            "*", "row_count = 0 AS _deleted"
                        ),
                        batch,
                    )
                    changed_owners_df = increments_df.where(
                        "url_count <> 0 AND user_name IS NOT NULL"
                    ).select("user_name")
                    refresh_join(
                        owned_actions_df.select(*owned_table.key),
                        changed_owners_df,
                        batch,
                    )
                # Merge this last: a replayed batch needs the previous clicks to compute the same increments.
                clicks_replica.merge(click_actions_df, batch)

    return checkpoint.for_each_batch(raw_df, process_batch)
