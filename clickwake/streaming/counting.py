"""Jobs that keep counts in a keyed table while a stream runs.

Where only the new count matters, it lives in Spark's state store, behind a partial aggregation.
Where the old one is needed too, to retract it, it is looked up in a table. A target belongs to
its job's progress: a job that starts without progress needs an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickwake.functions.clock import hour_start
from clickwake.operators.changelog import as_inserts
from clickwake.operators.counts import (
    count_urls,
    prepare_count_changes,
    get_top_counts,
    compute_histogram_delta,
    net_counts,
    rank_top_counts,
    running_counts,
    drop_url_text,
)
from clickwake.operators.events import compact_events
from clickwake.operators.heavy_users import (
    SUMMARY_SCHEMA,
    add_to_summary,
    get_heavy_hitter_slots,
    summary_size,
)
from clickwake.operators.monitoring import change_rates
from clickwake.operators.screening import (
    filter_valid,
    filter_rejected,
    validate_keys,
    quarantine_invalid_rows,
)
from clickwake.plans.reuse import cached
from clickwake.sources.files import stream_files
from clickwake.sources.snapshot import Snapshot
from clickwake.streaming.ingest import for_each_valid_batch, upsert_aggregate
from clickwake.streaming.ordering import with_order_check
from clickwake.streaming.progress import BatchHandler, JobCheckpoint
from clickwake.streaming.replication import bootstrap_from_snapshot
from clickwake.streaming.state import (
    sum_by_key,
    compute_updated_totals,
    with_deduplication,
)
from clickwake.tables import Batch, Outbox, Sink, Table

COUNT_COLUMNS = "user_name STRING, url_count BIGINT"
NET_COUNT_COLUMNS = "user_name STRING, row_count BIGINT, url_count BIGINT"


def keep_counts(
    clicks: DataFrame, target: Table, progress: JobCheckpoint
) -> StreamingQuery:
    """Keep each user's `url_count`, with no window and no expiry."""
    return upsert_aggregate(count_urls(clicks), target, progress)


def keep_hourly_counts(
    clicks: DataFrame, target: Table, progress: JobCheckpoint
) -> StreamingQuery:
    """Keep `url_count` by `hour_start` and user. A click corrects its hour however late it comes."""
    hour = hour_start("emitted_at").alias("hour_start")
    return upsert_aggregate(
        count_urls(clicks.where("emitted_at IS NOT NULL"), hour), target, progress
    )


def keep_heavy_users(
    clicks: DataFrame, target: Table, progress: JobCheckpoint, share: float = 0.001
) -> StreamingQuery:
    """Keep, by `place`, the users with more than `share` of all clicks, in state of a fixed size."""
    size = progress.remember("summary-size", lambda: summary_size(share))
    summary = progress.state_table("summary", SUMMARY_SCHEMA, ["size"])

    def add(rows: DataFrame, batch: Batch) -> None:
        summary.merge(add_to_summary(summary.read(), rows, size), batch)
        target.merge(
            get_heavy_hitter_slots(summary.read(), share).selectExpr(
                "*", "user_name IS NULL AS _deleted"
            ),
            batch,
        )

    return progress.for_each_batch(clicks.select("user_name", "url"), add)


def keep_top_users(
    clicks: DataFrame, target: Table, progress: JobCheckpoint, size: int = 10
) -> StreamingQuery:
    """Keep the `size` users with the greatest counts in a table keyed by `place`.

    Counts only rise, so the new list is found among the old list and the counts that changed.
    """

    def rank(changed: DataFrame, _: Batch) -> None:
        contenders = get_top_counts(changed, size).unionByName(
            target.read().drop("place")
        )
        target.merge(
            rank_top_counts(
                contenders.groupBy("user_name").agg(
                    F.max("url_count").alias("url_count")
                ),
                size,
            )
        )

    return progress.for_each_batch(count_urls(clicks), rank, "update")


def keep_count_histogram(
    clicks: DataFrame, target: Table, progress: JobCheckpoint
) -> StreamingQuery:
    """Keep `user_count` by `url_count`. A user leaves their old count, and emptied counts go."""
    counts = progress.state_table("counts", COUNT_COLUMNS, ["user_name"])

    def shift(rows: DataFrame, batch: Batch) -> None:
        increments = count_urls(rows)
        old = counts.lookup(increments.select("user_name"))
        with cached(old), cached(sum_by_key(old, increments, counts.key)) as new:
            histogram = compute_updated_totals(
                target, compute_histogram_delta(old, new)
            )
            target.merge(histogram.selectExpr("*", "user_count = 0 AS _deleted"), batch)
            counts.merge(new, batch)

    return progress.for_each_batch(clicks.select("user_name", "url"), shift)


def for_each_count_change(
    clicks: DataFrame,
    handle: BatchHandler,
    progress: JobCheckpoint,
    allow_late: bool = False,
) -> StreamingQuery:
    """Hand every step of each user's count to `handle`, as a changelog with retractions.

    Spark's update mode gives only one row per user and batch, and a stateful function would get
    all of a hot user's clicks in one task. So each batch runs the sliced running count, starting
    from the stored counts. Clicks count in the order of their `seq`. Steps cannot be taken back, so
    a click that misses its batch stops the job, or with `allow_late` counts when it arrives.
    """
    counts = progress.state_table("counts", COUNT_COLUMNS, ["user_name"])

    def step(rows: DataFrame, batch: Batch) -> None:
        if counts.has(batch):
            return
        added = count_urls(rows)
        with cached(counts.lookup(added.select("user_name"))) as earlier:
            handle(running_counts(rows, earlier), batch)
            counts.merge(sum_by_key(earlier, added, counts.key), batch)

    checked = step if allow_late else with_order_check(step, "seq", progress)
    return progress.for_each_batch(clicks.select("seq", "user_name", "url"), checked)


def maintain_url_counts(
    clicks: DataFrame,
    target: Table,
    quarantine: Sink,
    progress: JobCheckpoint,
    stored: DataFrame,
) -> list[StreamingQuery]:
    """Keep each named user's `url_count` over the `stored` clicks and a stream.

    The stored counts are landed once, and enter the state store with the first micro-batch. A
    second query sends the clicks without a name to `quarantine`.
    """
    nameless = progress.of("nameless")

    def screened(rows: DataFrame) -> DataFrame:
        return validate_keys(rows.select("user_name", "url"), ["user_name"])

    def land() -> str:
        path = f"{progress.path}/stored/{uuid4().hex}"
        count_urls(
            quarantine_invalid_rows(
                screened(stored), quarantine, nameless.opening_batch
            )
        ).write.parquet(path)
        return path

    opening = stream_files(
        progress.spark, progress.remember("stored", land), COUNT_COLUMNS
    )
    added = filter_valid(screened(clicks)).selectExpr(
        "user_name", "nvl2(url, 1L, 0L) AS url_count"
    )
    return [
        upsert_aggregate(sum_by_key(opening, added, ["user_name"]), target, progress),
        nameless.for_each_batch(
            filter_rejected(screened(clicks)),
            lambda rows, batch: quarantine_invalid_rows(rows, quarantine, batch),
        ),
    ]


def maintain_net_counts(
    changes: DataFrame, target: Table, progress: JobCheckpoint
) -> list[StreamingQuery]:
    """Keep `row_count` and `url_count` per user over a changelog that may repeat changes.

    One query drops the repeats and lands what each batch adds; another sums that in the state
    store. Only users who have rows are in the target. The others stay in the state, since a
    retraction can arrive before its addition.
    """
    landed = Outbox(progress.spark, f"{progress.path}/increments", NET_COUNT_COLUMNS)
    land = with_deduplication(
        lambda new, batch: landed.append(net_counts(new), batch),
        ["seq", "content"],
        progress,
    )
    sums = (F.sum(name).alias(name) for name in ("row_count", "url_count"))
    totals = (
        landed.follow()
        .groupBy("user_name")
        .agg(*sums)
        .selectExpr("*", "row_count <= 0 AS _deleted")
    )
    landing = progress.for_each_batch(prepare_count_changes(changes), land)
    return progress.chain(
        landing, lambda: upsert_aggregate(totals, target, progress.of("totals"))
    )


def maintain_table_counts(
    events: DataFrame,
    key: Sequence[str],
    target: Table,
    quarantine: Sink,
    progress: JobCheckpoint,
    snapshot: Snapshot | None = None,
) -> StreamingQuery:
    """Keep `row_count` and `url_count` per user of a table, from its snapshot and screened events.

    The job holds its own copy of the table and retracts what that copy held, so a wrong before
    image, or a change that is repeated or late, cannot make the counts drift.
    """
    row_type = events.schema["after"].dataType
    copy = progress.state_table(
        "rows", StructType([row_type[name] for name in [*key, "user_name", "url"]]), key
    )

    def load(rows: DataFrame, position: int) -> None:
        keyed = quarantine_invalid_rows(
            validate_keys(rows, key), quarantine, progress.opening_batch
        )
        copy.put(drop_url_text(keyed), progress.opening_batch)
        target.merge(
            net_counts(as_inserts(copy.read(), F.lit(position))), progress.opening_batch
        )

    def apply(valid: DataFrame, batch: Batch) -> None:
        with cached(drop_url_text(compact_events(valid, key))) as actions:
            with cached(net_counts(copy.changes_from(actions))) as increments:
                target.merge(
                    compute_updated_totals(target, increments).selectExpr(
                        "*", "row_count = 0 AS _deleted"
                    ),
                    batch,
                )
            copy.merge(actions, batch)

    return for_each_valid_batch(
        bootstrap_from_snapshot(events, snapshot, load, progress),
        apply,
        quarantine,
        progress,
    )


def maintain_change_rates(
    events: DataFrame, target: Table, progress: JobCheckpoint
) -> StreamingQuery:
    """Keep the hourly numbers of inserts, updates, deletes and invalid events of a screened log.

    The log must give each event a position of its own, since repeats are known by that alone.
    """

    def add(new: DataFrame, batch: Batch) -> None:
        target.merge(compute_updated_totals(target, change_rates(new)), batch)

    counted = events.select("seq", "op", "committed_at", "_reason")
    return progress.for_each_batch(counted, with_deduplication(add, ["seq"], progress))
