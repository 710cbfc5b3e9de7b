"""Streaming jobs that ingest rows into tables and other sinks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.functions.names import quoted
from clickwake.operators.binding import bind_by_position
from clickwake.operators.changelog import to_retract_stream
from clickwake.operators.screening import FailFastSink, quarantine_invalid_rows
from clickwake.plans.reuse import cached
from clickwake.streaming.ordering import with_order_check
from clickwake.streaming.progress import BatchHandler, JobCheckpoint
from clickwake.streaming.state import filter_unseen
from clickwake.tables import Batch, Sink, Table, declared_table


def append_stream(
    stream_df: DataFrame, target: Sink, checkpoint: JobCheckpoint
) -> StreamingQuery:
    """Append every row of a stream exactly once."""
    return checkpoint.for_each_batch(stream_df, target.append)


def for_each_valid_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    quarantine: Sink,
    checkpoint: JobCheckpoint,
    cache: bool = False,
) -> StreamingQuery:
    """Append the invalid rows of a validated stream to `quarantine` and pass the valid rows to `handler`.

    Each micro-batch is read twice, which is cheaper than caching for columnar files. Set `cache`
    when rows are expensive to compute, such as when parsing JSON.
    """

    def route_batch(validated_df: DataFrame, batch: Batch) -> None:
        with cached(validated_df) if cache else nullcontext():
            handler(quarantine_invalid_rows(validated_df, quarantine, batch), batch)

    return checkpoint.for_each_batch(stream_df, route_batch)


def insert_stream(
    stream_df: DataFrame,
    target: Table | str,
    checkpoint: JobCheckpoint,
    quarantine: Sink | None = None,
) -> StreamingQuery:
    """Insert each micro-batch as `insert` does. `target` is a table or the name of a declared table.

    The column mapping is validated before the job starts. Without a quarantine sink, a row that
    does not conform to the table's schema fails the job.
    """
    target = declared_table(stream_df.sparkSession, target)
    return for_each_valid_batch(
        bind_by_position(stream_df, target),
        target.put,
        quarantine or FailFastSink(),
        checkpoint,
    )


def upsert_aggregate(
    aggregated_df: DataFrame, target: Table, checkpoint: JobCheckpoint
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table keyed by its grouping columns."""
    # A replayed batch must execute to rebuild Spark's state, and upserting its totals is idempotent.
    return checkpoint.for_each_batch(
        aggregated_df, lambda updates_df, _: target.merge(updates_df), "update"
    )


def append_messages(
    changelog_df: DataFrame, target: Sink, quarantine: Sink, checkpoint: JobCheckpoint
) -> StreamingQuery:
    """Append a validated changelog stream as add and retract messages."""
    return for_each_valid_batch(
        changelog_df,
        lambda df, batch: target.append(to_retract_stream(df), batch),
        quarantine,
        checkpoint,
    )


def append_deduplicated(
    stream_df: DataFrame,
    target: Table,
    key_cols: Sequence[str],
    order_col: str,
    checkpoint: JobCheckpoint,
) -> StreamingQuery:
    """Deduplicate a stream ordered by `order_col` on `key_cols`, appending the first record for each key.

    The target table serves as the deduplication state, so keys are not stored separately and never
    expire. Rows with a null in any key column cannot be matched and are always appended. A
    micro-batch that arrives out of order fails the job.
    """
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols)
    value_cols = [
        name for name in stream_df.columns if name != order_col and name not in key_cols
    ]

    def append_new_records(batch_df: DataFrame, batch: Batch) -> None:
        keyed_df = batch_df.where(key_not_null)
        null_key_df = batch_df.where(f"NOT ({key_not_null})")
        earliest_df = keyed_df.groupBy(*key_cols).agg(
            F.min(F.struct(order_col, *value_cols)).alias("first")
        )
        new_df = filter_unseen(
            earliest_df.select(*key_cols, "first.*"), keyed_df, target, key_cols
        )
        target.append(new_df.unionByName(null_key_df), batch)

    return checkpoint.for_each_batch(
        stream_df, with_order_check(append_new_records, order_col, checkpoint)
    )
