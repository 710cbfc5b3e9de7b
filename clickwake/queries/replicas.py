"""Queries that create, replicate, validate and repair replicas of the keyed click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.jobs.click_app import CLICK_SCHEMA
from clickwake.jobs.maintenance import apply_event_batch, run_copy, run_repair
from clickwake.jobs.replication import start_replication
from clickwake.jobs.settings import Settings
from clickwake.operators.reconcile import compare_ranges, find_mismatched_keys
from clickwake.queries.shop import (
    BINLOG_IMAGE_COLUMNS,
    BINLOG_VIEWS_SQL,
    FILTER_USER,
    CLICK_KEY,
    ShopDataset,
)
from clickwake.queries.workspace import Workspace
from clickwake.streaming.counting import NET_COUNT_COLUMNS, maintain_table_counts
from clickwake.streaming.progress import await_all
from clickwake.streaming.replication import replicate
from clickwake.tables import Table

REPLICA_TABLE = "click_copy"
RANGE_WIDTH = 100

SOURCE_ROWS_SQL = f"{BINLOG_VIEWS_SQL} SELECT * FROM source_rows"
FILTERED_SOURCE_ROWS_SQL = f"{BINLOG_VIEWS_SQL} SELECT record_id, url FROM source_rows WHERE user_name = '{FILTER_USER}'"
SOURCE_COUNTS_SQL = f"{BINLOG_VIEWS_SQL} SELECT user_name, count(url) AS url_count FROM source_rows GROUP BY user_name"
RESNAPSHOTTED_REPLICA_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT * FROM source_rows UNION ALL SELECT * FROM click_replica ANTI JOIN source_steps USING (record_id)
"""
CAUGHT_UP_REPLICA_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT * FROM click_replica ANTI JOIN steps USING (record_id)
UNION ALL
SELECT record_id, user_name, url FROM steps
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, writes DESC) = 1 AND writes
"""
OVERWRITTEN_REPLICA_SQL = """
SELECT record_id, user_name, url FROM click_snapshot
UNION ALL SELECT * FROM click_replica ANTI JOIN click_snapshot USING (record_id)
"""
REPAIRS_SQL = """
WITH source AS (SELECT record_id, user_name, url FROM click_snapshot)
SELECT if(record_id IN (SELECT record_id FROM click_replica), '+U', '+I') AS op, *
FROM (FROM source EXCEPT FROM click_replica)
UNION ALL
SELECT if(record_id IN (SELECT record_id FROM source), '-U', '-D'), * FROM (FROM click_replica EXCEPT FROM source)
"""
MISMATCHES_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT record_id,
       CASE WHEN c.record_id IS NULL THEN 'missing' WHEN s.record_id IS NULL THEN 'extra'
            ELSE 'different' END AS problem,
       record_id IN (SELECT record_id FROM steps) AS in_log
FROM source_rows s FULL JOIN click_replica c USING (record_id)
WHERE problem <> 'different' OR s.user_name IS DISTINCT FROM c.user_name OR s.url IS DISTINCT FROM c.url
"""
RANGE_COMPARISON_SQL = f"""
WITH sides AS (
    SELECT record_id, user_name, url, count_if(in_source) AS in_source, count_if(NOT in_source) AS in_copy
    FROM (SELECT record_id, user_name, url, true AS in_source FROM click_snapshot
          UNION ALL SELECT *, false FROM click_replica)
    GROUP BY ALL)
SELECT record_id // {RANGE_WIDTH} - if(record_id % {RANGE_WIDTH} < 0, 1, 0) AS range_no,
       CAST(sum(in_source) AS BIGINT) AS source_rows, CAST(sum(in_copy) AS BIGINT) AS copy_rows,
       bool_and(in_source = in_copy) AS in_sync
FROM sides GROUP BY range_no
"""
KEYLESS_REPLICA_SQL = """
WITH changes AS (
    SELECT NULL AS seq, '+I' AS op, record_id, user_name, url FROM click_records
    UNION ALL
    SELECT DISTINCT seq, op, record_id, user_name, url FROM click_changelog WHERE op IN ('+I', '+U', '-U', '-D')),
live_additions AS (
    SELECT * FROM changes WHERE record_id IS NOT NULL
    QUALIFY sum(if(op[1] = '+', 1, -1)) OVER (PARTITION BY record_id, user_name, url) > 0 AND op[1] = '+')
SELECT record_id, user_name, url FROM live_additions
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, op DESC, user_name DESC, url DESC) = 1
"""


def _create_stale_replica(workspace: Workspace, shop: ShopDataset) -> Table:
    return workspace.table(
        REPLICA_TABLE, CLICK_SCHEMA, CLICK_KEY, starting_as=shop.path("click_replica")
    )


def _build_replica_settings(workspace: Workspace, shop: ShopDataset) -> Settings:
    return {
        "columns": CLICK_SCHEMA,
        "key": CLICK_KEY,
        "source": {
            "files": shop.path("click_snapshot"),
            "position_column": "snapshot_seq",
        },
        "log": {**shop.feed("click_binlog"), **BINLOG_IMAGE_COLUMNS},
        "target": workspace.table_settings(REPLICA_TABLE),
        **workspace.job_settings(),
    }


def replicate_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a keyed replica by loading the initial snapshot and then streaming the binlog."""
    workspace = Workspace(spark)
    replica = workspace.table(REPLICA_TABLE, CLICK_SCHEMA, CLICK_KEY)
    await_all(
        start_replication(
            spark, _build_replica_settings(workspace, ShopDataset(spark, sf_dir))
        )
    )
    return replica.read()


def replicate_onto_stale_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start replication on an existing replica with no checkpoint, which triggers a new snapshot."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    replica = _create_stale_replica(workspace, shop)
    await_all(start_replication(spark, _build_replica_settings(workspace, shop)))
    return replica.read()


def replicate_keyless_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate a table with duplicate or null ids, keeping the latest live row for each non-null id."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    replica = workspace.table(REPLICA_TABLE, CLICK_SCHEMA, CLICK_KEY)
    source_settings = {
        "source": {"files": shop.path("click_records")},
        "changelog": shop.feed("click_changelog"),
    }
    settings = {
        "columns": CLICK_SCHEMA,
        "key": CLICK_KEY,
        "target": workspace.table_settings(REPLICA_TABLE),
        **workspace.job_settings(),
    }
    await_all(start_replication(spark, settings | source_settings))
    return replica.read()


def replicate_one_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate the id and URL of one user's rows, handling updates that move rows into or out of the filter."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    replica = workspace.table(REPLICA_TABLE, "record_id BIGINT, url STRING", CLICK_KEY)
    user_filter = F.col("user_name") == FILTER_USER
    await_all(
        replicate(
            shop.binlog(streaming=True),
            replica,
            workspace.quarantine(),
            workspace.progress(),
            shop.snapshot(),
            user_filter,
        )
    )
    return replica.read()


def live_source_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally maintain per-user URL counts for the source table from its snapshot and binlog."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    counts_table = workspace.result_table(NET_COUNT_COLUMNS, ["user_name"])
    events_df = shop.binlog(streaming=True)
    await_all(
        maintain_table_counts(
            events_df,
            CLICK_KEY,
            counts_table,
            workspace.quarantine(),
            workspace.progress(),
            shop.snapshot(),
        )
    )
    return counts_table.read().drop("row_count")


def copy_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the keyed source once and upsert it into the existing replica."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    replica = _create_stale_replica(workspace, shop)
    run_copy(spark, _build_replica_settings(workspace, shop))
    return replica.read()


def catch_up_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catch up a stale replica without a snapshot by applying the entire binlog as one batch."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    replica = _create_stale_replica(workspace, shop)
    apply_event_batch(replica, shop.binlog(), workspace.quarantine())
    return replica.read()


def repair_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the stale replica to the snapshot without using the binlog, and return the applied changes."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    _create_stale_replica(workspace, shop)
    return run_repair(spark, _build_replica_settings(workspace, shop))


def reconcile_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the replica with the source's current state, distinguishing replication lag from data drift."""
    shop = ShopDataset(spark, sf_dir)
    return find_mismatched_keys(shop.read("click_replica"), shop.timeline())


def check_copy_by_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the replica with the snapshot in ranges of `RANGE_WIDTH` ids to find those that need a resync."""
    shop = ShopDataset(spark, sf_dir)
    return compare_ranges(
        shop.read("click_replica"),
        shop.read("click_snapshot"),
        "record_id",
        RANGE_WIDTH,
    )
