"""Streaming job that sessionizes clicks into a visits table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.visits import (
    SESSION_GAP,
    build_click_spans,
    build_visit_merge_actions,
)
from clickwake.streaming.progress import JobCheckpoint
from clickwake.tables import Batch, Table


def keep_visits(
    clicks: DataFrame,
    target: Table,
    progress: JobCheckpoint,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain all visits, including open ones, in a table keyed by `user_name` and `first_at`.

    Spark's session windows either drop clicks behind the watermark or re-emit all visits in
    every batch. Here the target table is the state, and each batch reads only the visits from
    days that its clicks can affect.
    """

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        first_day = batch_df.select(
            (F.min("emitted_at") - F.lit(session_gap)).cast("date")
        ).scalar()
        existing_visits = target.lookup(
            batch_df.select("user_name").distinct(),
            recent=F.col("last_day") >= first_day,
        )
        target.merge(
            build_visit_merge_actions(
                existing_visits, build_click_spans(batch_df, session_gap), session_gap
            ),
            batch,
        )

    return progress.for_each_batch(
        clicks.select("user_name", "url", "emitted_at"), merge_batch
    )
