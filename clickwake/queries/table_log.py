"""History, audit and monitoring queries over the keyed click table's snapshot and binlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.operators.changelog import as_inserts
from clickwake.operators.events import (
    filter_after_position,
    compact_events,
    union_snapshot_and_log,
)
from clickwake.operators.lineage import resolve_key_change_chains
from clickwake.operators.monitoring import capture_lag
from clickwake.operators.screening import (
    filter_valid,
    filter_rejected,
    quarantine_invalid_rows,
)
from clickwake.operators.timeline import position_at
from clickwake.queries.shop import BINLOG_VIEWS_SQL, CLICK_KEY, ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.streaming.counting import maintain_change_rates
from clickwake.streaming.printing import print_table
from clickwake.streaming.progress import await_all

RESTORE_TIME = datetime(2025, 3, 25)

SNAPSHOT_INSERTS_SQL = """
SELECT '+I' AS op, max(snapshot_seq) OVER () AS seq, record_id, user_name, url FROM click_snapshot
"""
FULL_CHANGELOG_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT CASE WHEN op = 'u' THEN if(writes, '+U', '-U') ELSE if(writes, '+I', '-D') END AS op,
       seq, record_id, user_name, url
FROM source_steps
"""
PRINTED_TABLE_SQL = f"""
SELECT seq, op || '[' || record_id || ', ' || coalesce(user_name, 'null')
            || ', ' || coalesce(url, 'null') || ']' AS line
FROM ({FULL_CHANGELOG_SQL})
"""
COMPACTED_LOG_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT record_id, seq, NOT writes AS deleted, if(writes, user_name, NULL) AS user_name, if(writes, url, NULL) AS url
FROM steps QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, writes DESC) = 1
"""
HISTORY_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT record_id, seq AS from_seq, lead(seq) OVER (PARTITION BY record_id ORDER BY seq, writes) AS to_seq,
       user_name, url
FROM source_steps QUALIFY writes
"""
SOFT_DELETE_ROWS_SQL = f"""{BINLOG_VIEWS_SQL},
last_writes AS (
    SELECT * FROM source_steps WHERE writes QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1)
SELECT record_id, user_name, url, record_id NOT IN (SELECT record_id FROM source_rows) AS deleted, last_seq
FROM last_writes JOIN (SELECT record_id, max(seq) AS last_seq FROM source_steps GROUP BY record_id) USING (record_id)
"""
RESTORED_ROWS_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT record_id, user_name, url FROM source_steps
WHERE seq = (SELECT seq FROM handoff)
   OR seq <= (SELECT max(seq) FROM click_binlog WHERE committed_at <= TIMESTAMP '{RESTORE_TIME}')
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, writes DESC) = 1 AND writes
"""
ROLLED_BACK_ROWS_SQL = f"""{BINLOG_VIEWS_SQL},
undone AS (SELECT * FROM steps WHERE seq <= (SELECT seq FROM handoff))
SELECT record_id, user_name, url FROM click_snapshot ANTI JOIN undone USING (record_id)
UNION ALL
SELECT record_id, user_name, url FROM undone
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq, writes) = 1 AND NOT writes
"""
# Pairs each post-snapshot change with `held`, the row for its id immediately before the event.
_PREVIOUS_ROWS_SQL = f"""{BINLOG_VIEWS_SQL},
outcomes AS (
    SELECT record_id, seq, if(writes, {{'user_name': user_name, 'url': url}}, NULL) AS outcome FROM source_steps
    QUALIFY row_number() OVER (PARTITION BY record_id, seq ORDER BY writes DESC) = 1),
states AS (
    SELECT *, lag(outcome) OVER (PARTITION BY record_id ORDER BY seq) AS held FROM outcomes
    QUALIFY seq > (SELECT seq FROM handoff))
"""
NORMALIZED_CHANGES_SQL = f"""{_PREVIOUS_ROWS_SQL}
SELECT if(held IS NULL, '+I', '+U') AS op, seq, record_id, outcome.user_name AS user_name, outcome.url AS url
FROM states WHERE outcome IS NOT NULL AND outcome IS DISTINCT FROM held
UNION ALL
SELECT if(outcome IS NULL, '-D', '-U'), seq, record_id, held.user_name, held.url
FROM states WHERE held IS NOT NULL AND outcome IS DISTINCT FROM held
"""
AUDIT_FINDINGS_SQL = f"""{_PREVIOUS_ROWS_SQL}
SELECT e.seq, if(held IS NULL, 'missing_row', 'stale_before') AS finding, record_id
FROM logged e JOIN states s ON s.seq = e.seq AND record_id = before_id
WHERE op IN ('u', 'd') AND held IS DISTINCT FROM {{'user_name': before_user, 'url': before_url}}
UNION ALL
SELECT e.seq, 'id_taken', record_id FROM logged e JOIN states s ON s.seq = e.seq AND record_id = after_id
WHERE (op IN ('c', 'r') OR op = 'u' AND before_id <> after_id) AND held IS NOT NULL
UNION ALL
SELECT seq, 'invalid', NULL FROM logged WHERE NOT is_valid AND seq > (SELECT seq FROM handoff)
"""
KEY_CHANGE_CHAINS_SQL = """
WITH RECURSIVE
moves AS (SELECT DISTINCT seq, before_id, after_id FROM click_binlog WHERE op = 'u' AND before_id <> after_id),
concerns AS (
    SELECT seq, before_id AS id FROM moves UNION SELECT seq, after_id FROM moves
    UNION SELECT seq, before_id FROM click_binlog WHERE op = 'd'
    UNION SELECT seq, after_id FROM click_binlog WHERE op IN ('c', 'r')),
links AS (
    SELECT m.seq, n.seq AS next_seq, n.after_id
    FROM moves m
    JOIN (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq FROM concerns) c
      ON c.seq = m.seq AND c.id = m.after_id
    JOIN moves n ON n.seq = c.next_seq AND n.before_id = m.after_id),
chains AS (
    SELECT seq AS chain, seq, before_id AS first_id, after_id, CAST(1 AS BIGINT) AS hop
    FROM moves WHERE seq NOT IN (SELECT next_seq FROM links)
    UNION ALL
    SELECT chain, next_seq, first_id, links.after_id, hop + 1 FROM chains JOIN links USING (seq))
SELECT seq, first_id, arg_max(after_id, hop) OVER (PARTITION BY chain) AS last_id, hop FROM chains
"""
CHANGE_RATES_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT date_trunc('hour', committed_at) AS hour_start,
       count(*) FILTER (is_valid AND op IN ('c', 'r')) AS inserts, count(*) FILTER (is_valid AND op = 'u') AS updates,
       count(*) FILTER (is_valid AND op = 'd') AS deletes, count(*) FILTER (NOT is_valid) AS invalid
FROM logged GROUP BY hour_start
"""


def snapshot_as_inserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit every existing row as an insert at the snapshot's log position."""
    snapshot = ShopDataset(spark, sf_dir).snapshot()
    position = snapshot.position()
    return as_inserts(snapshot.rows(), F.lit(position))


def whole_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the snapshot and the binlog into one changelog, with no gap or overlap between them."""
    timeline = ShopDataset(spark, sf_dir).timeline(Workspace(spark).quarantine())
    return union_snapshot_and_log(timeline.snapshot, timeline.position, timeline.events)


def print_snapshot_and_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print the snapshot and then each binlog change to a text log."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    text_log = workspace.text_log()
    await_all(
        print_table(
            shop.binlog(streaming=True),
            text_log,
            workspace.quarantine(),
            workspace.progress(),
            shop.snapshot(),
        )
    )
    return text_log.read()


def compact_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the binlog to the latest change per id, including tombstones, and write the result."""
    workspace = Workspace(spark)
    compacted_df = compact_events(
        quarantine_invalid_rows(
            ShopDataset(spark, sf_dir).binlog(), workspace.quarantine()
        ),
        CLICK_KEY,
    )
    return workspace.store(
        compacted_df.selectExpr(
            "record_id", "_seq AS seq", "_deleted AS deleted", "user_name", "url"
        )
    )


def row_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every version of every row with its validity range in log positions (SCD Type 2)."""
    workspace = Workspace(spark)
    return workspace.store(
        ShopDataset(spark, sf_dir).timeline(workspace.quarantine()).history()
    )


def copy_with_deleted_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a keyed replica with soft deletes: deleted rows are flagged and keep their last values."""
    workspace = Workspace(spark)
    return workspace.store(
        ShopDataset(spark, sf_dir).timeline(workspace.quarantine()).with_deleted_rows(),
        CLICK_KEY,
    )


def restore_table(
    spark: SparkSession, sf_dir: str, as_of: datetime = RESTORE_TIME
) -> DataFrame:
    """Restore the table to a point in time by rolling the snapshot forward; earlier times return the snapshot."""
    shop = ShopDataset(spark, sf_dir)
    timeline = shop.timeline()
    position = position_at(shop.read("click_binlog"), as_of)
    return timeline.snapshot if position is None else timeline.rows_at(position)


def rewind_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the table at the start of the retained binlog by rolling back changes from the snapshot."""
    return ShopDataset(spark, sf_dir).timeline().rows_before_log()


def normalize_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a full changelog with reconstructed before images, for a log whose own are unreliable."""
    return ShopDataset(spark, sf_dir).timeline().true_changelog()


def audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find post-snapshot events that are invalid or inconsistent with the preceding table state."""
    shop = ShopDataset(spark, sf_dir)
    timeline = shop.timeline()
    invalid_df = filter_after_position(
        filter_rejected(shop.binlog()), timeline.position
    ).selectExpr("seq", "'invalid' AS finding")
    return timeline.contradictions().unionByName(
        invalid_df.distinct(), allowMissingColumns=True
    )


def id_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace rows through primary key changes so that old ids can be mapped to the latest id."""
    return resolve_key_change_chains(
        filter_valid(ShopDataset(spark, sf_dir).binlog()), "record_id"
    )


def live_change_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly counts of inserts, updates, deletes and invalid events."""
    workspace = Workspace(spark)
    schema = "hour_start TIMESTAMP_NTZ, inserts BIGINT, updates BIGINT, deletes BIGINT, invalid BIGINT"
    rates_table = workspace.result_table(schema, ["hour_start"])
    await_all(
        maintain_change_rates(
            ShopDataset(spark, sf_dir).binlog(streaming=True),
            rates_table,
            workspace.progress(),
        )
    )
    return rates_table.read()


def daily_capture_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the CDC lag between commit and capture."""
    return capture_lag(ShopDataset(spark, sf_dir).read("click_binlog"))
