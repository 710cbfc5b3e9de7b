"""Expose query results and job output as streams for downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.changelog import (
    as_inserts,
    extract_inserted_rows,
    is_changelog,
)
from clickwake.plans.reuse import cached
from clickwake.sources.files import stream_files
from clickwake.streaming.progress import JobCheckpoint
from clickwake.tables import Batch, Sink


def _as_stream(df: DataFrame, path: str) -> DataFrame:
    if df.isStreaming:
        return df
    df.write.parquet(path)
    return stream_files(df.sparkSession, path, df.schema)


def to_append_stream(df: DataFrame, path: str) -> DataFrame:
    """Convert a DataFrame to an append-only stream. Batch input is staged in the new directory `path`.

    Updates and deletes are rejected: a changelog fails at its first such change, and Spark rejects
    a streaming aggregation when a consumer starts it in append mode.
    """
    return _as_stream(extract_inserted_rows(df) if is_changelog(df) else df, path)


def to_changelog_stream(
    df: DataFrame, path: str, order_col: str | None = None
) -> DataFrame:
    """Convert a DataFrame to a changelog stream. Batch input is staged in the new directory `path`.

    Rows become inserts and `order_col` becomes `seq`; it is optional only for batch input. An
    existing changelog is passed through unchanged. For streaming aggregations, see `append_changes`.
    """
    if is_changelog(df):
        return _as_stream(df, path)
    if df.isStreaming and order_col is None:
        raise ValueError(
            "a stream's rows cannot be numbered; name the column that holds their positions"
        )
    inserts_df = (
        as_inserts(df.withColumnRenamed(order_col, "_order"), F.col("_order"))
        if order_col
        else as_inserts(df)
    )
    return _as_stream(inserts_df.drop("_order"), path)


def append_changes(
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    target: Sink,
    checkpoint: JobCheckpoint,
) -> StreamingQuery:
    """Append the changelog of a streaming aggregation grouped by `key_cols`, with the batch ID as `seq`.

    Spark emits only the updated rows, so the job stores the previous rows to generate retractions.
    """
    published_table = checkpoint.state_table(
        "published", aggregated_df.schema, key_cols
    )

    def publish_changes(updates_df: DataFrame, batch: Batch) -> None:
        with cached(updates_df):
            changelog_df = published_table.changes_from(updates_df)
            target.append(
                changelog_df.selectExpr(
                    "op", f"{batch.number}L AS seq", "* EXCEPT (op)"
                ),
                batch,
            )
            # Merge replayed batches too, because Spark must execute them to rebuild its state.
            published_table.merge(updates_df)

    return checkpoint.for_each_batch(aggregated_df, publish_changes, "update")


def append_and_read_stream(
    stream_df: DataFrame, path: str, checkpoint: JobCheckpoint
) -> tuple[StreamingQuery, DataFrame]:
    """Append a stream to the Parquet table at `path`, and return the query and a stream of the appended rows.

    Spark's file sink records committed files in a metadata log that its file source reads, so a
    consumer sees each row exactly once, and either job can be stopped independently.
    """
    query = checkpoint.start(
        stream_df.writeStream.format("parquet").option("path", path)
    )
    return query, stream_df.sparkSession.readStream.schema(stream_df.schema).parquet(
        path
    )
