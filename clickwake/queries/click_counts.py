"""Batch and streaming queries for per-user click counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.counts import count_urls, replay_counts, running_counts
from clickwake.operators.visits import VISIT_SCHEMA, VISIT_KEY
from clickwake.queries.shop import ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.streaming import counting
from clickwake.streaming.counting import COUNT_COLUMNS
from clickwake.streaming.handoff import append_changes
from clickwake.streaming.ingest import upsert_aggregate
from clickwake.streaming.printing import print_running_counts
from clickwake.streaming.progress import JobCheckpoint, await_all
from clickwake.streaming.visits import keep_visits
from clickwake.tables import Outbox, Table

COUNT_CHANGE_COLUMNS = f"op STRING, seq BIGINT, {COUNT_COLUMNS}"

STORED_COUNTS_SQL = (
    "SELECT user_name, count(url) AS url_count FROM click_records GROUP BY user_name"
)
STREAMED_COUNTS_SQL = "SELECT username AS user_name, count(url) AS url_count FROM click_events GROUP BY username"
COMBINED_COUNTS_SQL = """
SELECT user_name, count(url) AS url_count
FROM (SELECT user_name, url FROM click_records UNION ALL SELECT username, url FROM click_events)
WHERE user_name IS NOT NULL GROUP BY user_name
"""
COUNT_CHANGES_SQL = """
WITH running AS (
    SELECT arrival_no AS seq, username AS user_name, url,
           count(url) OVER clicks AS url_count, row_number() OVER clicks AS click_no
    FROM click_events WINDOW clicks AS (PARTITION BY username ORDER BY arrival_no))
SELECT '+I' AS op, seq, user_name, url_count FROM running WHERE click_no = 1
UNION ALL SELECT '-U', seq, user_name, url_count - 1 FROM running WHERE click_no > 1 AND url IS NOT NULL
UNION ALL SELECT '+U', seq, user_name, url_count FROM running WHERE click_no > 1 AND url IS NOT NULL
"""
COUNT_LINES_SQL = f"""
SELECT seq AS arrival_no, op || '[' || coalesce(user_name, 'null') || ', ' || url_count || ']' AS line
FROM ({COUNT_CHANGES_SQL})
"""
REPLAYED_COUNTS_SQL = f"""
SELECT user_name, max(url_count) AS url_count, count(*) FILTER (op = '-U') AS retractions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM ({COUNT_CHANGES_SQL}) GROUP BY user_name
"""
TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY url_count DESC, user_name NULLS LAST) AS INTEGER) AS place, user_name, url_count
FROM ({STREAMED_COUNTS_SQL}) QUALIFY place <= 10
"""
COUNT_HISTOGRAM_SQL = f"SELECT url_count, count(*) AS user_count FROM ({STREAMED_COUNTS_SQL}) GROUP BY url_count"
HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', emitted_at) AS hour_start, username AS user_name, count(url) AS url_count
FROM click_events WHERE emitted_at IS NOT NULL GROUP BY ALL
"""
VISITS_SQL = """
WITH paused AS (
    SELECT username, url, emitted_at,
           emitted_at > lag(emitted_at) OVER (PARTITION BY username ORDER BY emitted_at) + INTERVAL 30 MINUTE AS resumes
    FROM click_events WHERE username IS NOT NULL AND emitted_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY username ORDER BY emitted_at) AS visit FROM paused)
SELECT username AS user_name, min(emitted_at) AS first_at, max(emitted_at) AS last_at,
       count(*) AS click_count, count(url) AS url_count
FROM numbered GROUP BY username, visit
"""


def _run_job_and_read_table(
    job: Callable[[DataFrame, Table, JobCheckpoint], StreamingQuery],
    shop: ShopDataset,
    schema: str,
    key: Sequence[str],
) -> DataFrame:
    """Run a job until it has consumed the click stream, then return the contents of its target table."""
    workspace = Workspace(shop.spark)
    target = workspace.result_table(schema, key)
    await_all(job(shop.clicks(streaming=True), target, workspace.progress()))
    return target.read()


def stored_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each user's clicked URLs in the stored click table."""
    return count_urls(ShopDataset(spark, sf_dir).read("click_records"))


def backfill_count_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full changelog of each user's running count in a single batch."""
    return running_counts(ShopDataset(spark, sf_dir).clicks())


def live_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each user's count of clicked URLs from the stream."""
    return _run_job_and_read_table(
        counting.keep_counts, ShopDataset(spark, sf_dir), COUNT_COLUMNS, ["user_name"]
    )


def live_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly per-user counts by event time, updating past hours when clicks arrive late."""
    schema = f"hour_start TIMESTAMP_NTZ, {COUNT_COLUMNS}"
    return _run_job_and_read_table(
        counting.keep_hourly_counts,
        ShopDataset(spark, sf_dir),
        schema,
        ["hour_start", "user_name"],
    )


def live_top_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top ten users by click count."""
    return _run_job_and_read_table(
        counting.keep_top_users,
        ShopDataset(spark, sf_dir),
        f"place INT, {COUNT_COLUMNS}",
        ["place"],
    )


def live_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track heavy hitters (users with over 0.1% of all clicks) using bounded state."""
    schema = "place INT, user_name STRING, approx_count BIGINT"
    return _run_job_and_read_table(
        counting.keep_heavy_users, ShopDataset(spark, sf_dir), schema, ["place"]
    ).drop("place")


def live_count_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a histogram of users by click count."""
    schema = "url_count BIGINT, user_count BIGINT"
    return _run_job_and_read_table(
        counting.keep_count_histogram, ShopDataset(spark, sf_dir), schema, ["url_count"]
    )


def live_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the click stream into visits, which end after more than 30 minutes of inactivity."""
    return _run_job_and_read_table(
        keep_visits, ShopDataset(spark, sf_dir), VISIT_SCHEMA, VISIT_KEY
    ).drop("last_day")


def stored_then_live_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a keyed table of counts from the stored clicks, then update it from the stream."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    counts_table = workspace.table("user_counts", COUNT_COLUMNS, ["user_name"])
    stored_clicks = shop.read("click_records")
    click_stream = shop.clicks(streaming=True)
    await_all(
        *counting.maintain_url_counts(
            click_stream,
            counts_table,
            workspace.quarantine(),
            workspace.progress(),
            stored_clicks,
        )
    )
    return counts_table.read()


def print_live_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print every change to a user's count to a text log, including the retraction of the old value."""
    workspace = Workspace(spark)
    log = workspace.text_log()
    clicks = ShopDataset(spark, sf_dir).clicks_in_order(workspace.progress())
    await_all(print_running_counts(clicks, log, workspace.progress()))
    return log.read().withColumnRenamed("seq", "arrival_no")


def follow_count_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the running count's changelog to a consumer that maintains its own table from the changes alone."""
    workspace = Workspace(spark)
    producer_checkpoint = workspace.progress().of("count")
    consumer_checkpoint = workspace.progress().of("consumer")
    outbox = Outbox(spark, workspace.path("changes"), COUNT_CHANGE_COLUMNS)
    replayed_counts = replay_counts(outbox.follow())
    table = workspace.result_table(replayed_counts.schema, ["user_name"])
    producer_query = counting.for_each_count_change(
        ShopDataset(spark, sf_dir).clicks_in_order(producer_checkpoint),
        outbox.append,
        producer_checkpoint,
    )
    await_all(
        *producer_checkpoint.chain(
            producer_query,
            lambda: upsert_aggregate(replayed_counts, table, consumer_checkpoint),
        )
    )
    return table.read()


def count_changes_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the running count as a compacted changelog, with at most one update per user per micro-batch."""
    workspace = Workspace(spark)
    changelog_table = workspace.result_table(COUNT_CHANGE_COLUMNS)
    counts = count_urls(ShopDataset(spark, sf_dir).clicks(streaming=True))
    await_all(
        append_changes(counts, ["user_name"], changelog_table, workspace.progress())
    )
    return changelog_table.read()
