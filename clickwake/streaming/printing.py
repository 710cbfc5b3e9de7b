"""Streaming jobs that print rows and changelogs to a `Console` or `TextLog` sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.functions.lines import change_line, format_click
from clickwake.operators.changelog import as_inserts, get_data_columns
from clickwake.operators.events import to_changelog
from clickwake.sources.snapshot import Snapshot
from clickwake.streaming.counting import for_each_count_change
from clickwake.streaming.ingest import append_stream, for_each_valid_batch
from clickwake.streaming.progress import JobCheckpoint
from clickwake.streaming.replication import bootstrap_from_snapshot
from clickwake.streaming.state import with_deduplication
from clickwake.tables import Batch, Sink


def format_change_lines(changelog_df: DataFrame) -> DataFrame:
    """Format a changelog as `seq` and `line`, preserving the optional `_step` column that breaks ties on `seq`."""
    step_cols = ["_step"] if "_step" in changelog_df.columns else []
    value_cols = (
        changelog_df[name]
        for name in get_data_columns(changelog_df)
        if name not in step_cols
    )
    return changelog_df.select(
        "seq", change_line(changelog_df["op"], *value_cols).alias("line"), *step_cols
    )


def print_changes(
    changelog_df: DataFrame, sink: Sink, checkpoint: JobCheckpoint
) -> StreamingQuery:
    """Print each row of a changelog stream."""
    return append_stream(format_change_lines(changelog_df), sink, checkpoint)


def print_clicks(
    clicks: DataFrame, sink: Sink, checkpoint: JobCheckpoint
) -> StreamingQuery:
    """Print each click `(seq, user_name, url, id)` as a line of text."""
    line = format_click(clicks["user_name"], clicks["url"], clicks["id"])
    return append_stream(clicks.select("seq", line.alias("line")), sink, checkpoint)


def print_table(
    events_df: DataFrame,
    sink: Sink,
    quarantine: Sink,
    checkpoint: JobCheckpoint,
    snapshot: Snapshot | None = None,
) -> StreamingQuery:
    """Print a table's snapshot, followed by its validated, deduplicated CDC events."""

    def print_snapshot(snapshot_df: DataFrame, position: int) -> None:
        sink.append(
            format_change_lines(as_inserts(snapshot_df, F.lit(position))),
            checkpoint.opening_batch,
        )

    # Deduplicate on content too: distinct events can share a position, e.g. snapshot rows in the log.
    print_deduplicated = with_deduplication(sink.append, ["seq", "content"], checkpoint)

    def print_events(valid_df: DataFrame, batch: Batch) -> None:
        with_step_df = valid_df.withColumn(
            "_step", valid_df["_within"] if "_within" in valid_df.columns else F.lit(0)
        )
        lines_df = format_change_lines(to_changelog(with_step_df, "_step"))
        print_deduplicated(
            lines_df.withColumn("content", F.xxhash64("line", "_step")), batch
        )

    post_snapshot_df = bootstrap_from_snapshot(
        events_df, snapshot, print_snapshot, checkpoint
    )
    return for_each_valid_batch(post_snapshot_df, print_events, quarantine, checkpoint)


def print_running_counts(
    clicks: DataFrame, sink: Sink, checkpoint: JobCheckpoint, allow_late: bool = False
) -> StreamingQuery:
    """Print every update of each user's count, with a retraction of the previous value. See `for_each_count_change`."""
    # Break ties between clicks with the same `seq` so that each count is printed before its retraction.
    tiebreaker = F.expr("2 * url_count + IF(op = '-U', 1, 0)")

    def print_count_changes(changelog_df: DataFrame, batch: Batch) -> None:
        sink.append(
            format_change_lines(changelog_df.withColumn("_step", tiebreaker)), batch
        )

    return for_each_count_change(clicks, print_count_changes, checkpoint, allow_late)
