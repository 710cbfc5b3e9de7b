"""Streaming jobs that replicate a source table into a keyed target table.

Each micro-batch is compacted to one merge action per key before the shuffle, so a hot key costs
only one row. Actions carry their log positions, which the target uses to ignore stale changes.
The result does not depend on event order, duplicate delivery or batch boundaries.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.functions.hashing import fingerprint
from clickwake.operators.changelog import (
    as_inserts,
    merge_row_balances,
    get_latest_live_rows,
    validate_changes,
    compute_row_balances,
)
from clickwake.operators.events import (
    filter_after_position,
    to_insert_events,
    compact_events,
    validate_events,
)
from clickwake.operators.relational import select
from clickwake.operators.screening import validate_keys, quarantine_invalid_rows
from clickwake.plans.groups import deduplicate_by_key
from clickwake.plans.reuse import cached
from clickwake.sources.snapshot import Snapshot
from clickwake.streaming.ingest import for_each_valid_batch
from clickwake.streaming.progress import JobCheckpoint
from clickwake.streaming.state import with_deduplication, build_replace_actions
from clickwake.tables import Batch, Sink, Table

log = logging.getLogger(__name__)


def bootstrap_from_snapshot(
    events: DataFrame,
    snapshot: Snapshot | None,
    load_fn: Callable[[DataFrame, int], None],
    checkpoint: JobCheckpoint,
) -> DataFrame:
    """Call `load_fn` once with the snapshot's rows and log position, and return the later events.

    The position is checkpointed before the rows are read. If the load is interrupted, the next run
    reads newer rows but resumes the log from the same position, so no change is missed.
    """
    if snapshot is None:
        return events
    position = checkpoint.remember("snapshot-position", snapshot.position)
    checkpoint.remember("snapshot-loaded", lambda: load_fn(snapshot.rows(), position))
    log.info("the snapshot is loaded; following the log after position %d", position)
    return filter_after_position(events, position)


def replicate(
    events: DataFrame,
    target: Table,
    quarantine: Sink,
    checkpoint: JobCheckpoint,
    snapshot: Snapshot | None = None,
    where: Column | None = None,
    tie: str | None = None,
    cache: bool = False,
) -> StreamingQuery:
    """Merge a stream of validated change events into `target` on the target's key.

    If there is no saved checkpoint, `snapshot` is first upserted into the target. Snapshot rows
    with a null key go to `quarantine`, and duplicate keys resolve to the greatest row. The target
    may have fewer columns than the source. With `where`, it holds only the matching rows, and
    updates can move rows into or out of that filter. `tie` names the tiebreaker column for events
    with the same position. Enable `cache` when events are expensive to decode.
    """
    row_filter = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    # Fail fast on an unknown column, before it can turn every change into a delete.
    select(events.select("after.*"), row_filter)

    def load_snapshot(snapshot_df: DataFrame, position: int) -> None:
        valid_df = quarantine_invalid_rows(
            validate_keys(snapshot_df, target.key), quarantine, checkpoint.opening_batch
        )
        target.merge(
            deduplicate_by_key(valid_df, target.key).where(row_filter),
            checkpoint.opening_batch,
        )

    def merge_batch(valid_df: DataFrame, batch: Batch) -> None:
        actions = compact_events(valid_df, target.key, tie)
        target.merge(
            actions.withColumn("_deleted", actions["_deleted"] | ~row_filter), batch
        )

    return for_each_valid_batch(
        bootstrap_from_snapshot(events, snapshot, load_snapshot, checkpoint),
        merge_batch,
        quarantine,
        checkpoint,
        cache,
    )


def replicate_inserts(
    inserts: DataFrame,
    order_col: str,
    target: Table,
    quarantine: Sink,
    checkpoint: JobCheckpoint,
) -> StreamingQuery:
    """Upsert the latest row per key, ordered by `order_col`, from the inserts of a keyless table."""
    events = validate_events(
        to_insert_events(inserts, order_col, target.columns), target.key
    )
    return replicate(events, target, quarantine, checkpoint)


def replicate_keyless(
    changes: DataFrame,
    target: Table,
    quarantine: Sink,
    checkpoint: JobCheckpoint,
    snapshot: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Replicate the latest live row per key from the snapshot and changelog of a source with non-unique keys.

    The job tracks a balance for every distinct row, so deleting the newer of two rows with the same
    key restores the older one (see `get_latest_live_rows`). Snapshot rows are treated as older than
    any change, and changes are deduplicated. Null keys and unknown operations go to `quarantine`.
    """
    changes = changes.select("op", "seq", *target.columns)
    balance_table = checkpoint.state_table(
        "tallies", compute_row_balances(changes).schema, target.columns
    )

    def load_snapshot() -> None:
        initial_batch = checkpoint.opening_batch
        valid_df = quarantine_invalid_rows(
            validate_keys(snapshot().select(target.columns), target.key),
            quarantine,
            initial_batch,
        )
        balance_table.merge(
            compute_row_balances(as_inserts(valid_df, F.lit(None))), initial_batch
        )
        target.merge(
            get_latest_live_rows(balance_table.read(), target.key), initial_batch
        )

    def merge_batch(new_df: DataFrame, batch: Batch) -> None:
        # If the job stopped between the two writes, the stored balances already include this batch.
        pending_df = new_df.limit(0) if balance_table.has(batch) else new_df
        with (
            cached(new_df.select(*target.key).distinct()) as keys_df,
            cached(
                compute_row_balances(
                    pending_df.drop("_content"), balance_table.lookup(keys_df)
                )
            ) as balances_df,
        ):
            balance_table.merge(balances_df.where("_changed"), batch)
            with cached(get_latest_live_rows(balances_df, target.key)) as live_df:
                target.merge(build_replace_actions(keys_df, live_df), batch)

    deduplicate_and_merge = with_deduplication(
        merge_batch, ["seq", "_content"], checkpoint
    )

    def process_batch(valid_df: DataFrame, batch: Batch) -> None:
        deduplicate_and_merge(
            valid_df.withColumn("_content", fingerprint(valid_df.columns)), batch
        )

    if snapshot:
        checkpoint.remember("snapshot-loaded", load_snapshot)
    return for_each_valid_batch(
        validate_changes(changes, target.key), process_batch, quarantine, checkpoint
    )
