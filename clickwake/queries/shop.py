"""Table schemas, readers and SQL views for the shop dataset, shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.click_app import CLICK_SCHEMA
from clickwake.jobs.settings import Settings, open_feed
from clickwake.operators.events import nest_images, validate_events
from clickwake.operators.screening import filter_valid, quarantine_invalid_rows
from clickwake.operators.timeline import Timeline
from clickwake.session import get_max_batch_bytes
from clickwake.sources.snapshot import Snapshot
from clickwake.streaming.ordering import read_ordered_stream
from clickwake.streaming.progress import JobCheckpoint
from clickwake.tables import Sink

SCHEMAS = {
    # The raw clickstream, and a second feed landed as JSON lines.
    "click_events": (
        "arrival_no BIGINT, username STRING, url STRING, id BIGINT, run_id BIGINT, emitted_at TIMESTAMP_NTZ"
    ),
    "click_lines": "line_no BIGINT, payload STRING",
    # A stored click table with no primary key, and the changelog of another keyless table.
    "click_records": CLICK_SCHEMA,
    "click_changelog": f"op STRING, seq BIGINT, {CLICK_SCHEMA}",
    # A keyed click table: its snapshot, its binlog and a stale replica.
    "click_snapshot": f"{CLICK_SCHEMA}, snapshot_seq BIGINT",
    "click_binlog": (
        "seq BIGINT, op STRING, before_id BIGINT, before_user STRING, before_url STRING, "
        "after_id BIGINT, after_user STRING, after_url STRING, committed_at TIMESTAMP_NTZ, captured_at TIMESTAMP_NTZ"
    ),
    "click_replica": CLICK_SCHEMA,
    # A server's multi-table CDC log, landed as JSON lines.
    "cdc_lines": "line_no BIGINT, payload STRING",
    # Another server's binlog, as landed by a binlog reader.
    "binlog_lines": "line_no BIGINT, payload STRING",
}
CLICK_KEY = ["record_id"]
CLICK_COLUMN_RENAMES = {"arrival_no": "seq", "username": "user_name"}
BINLOG_IMAGE_COLUMNS = {
    "before": {
        "record_id": "before_id",
        "user_name": "before_user",
        "url": "before_url",
    },
    "after": {"record_id": "after_id", "user_name": "after_user", "url": "after_url"},
}
# The user name that the filtering queries match on.
FILTER_USER = "Bob"


@dataclass(frozen=True)
class ShopDataset:
    """A dataset directory with one Parquet file or directory per table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def feed(self, table: str) -> Settings:
        """Return the settings for streaming a table, with micro-batches sized for the cluster."""
        options = {"maxBytesPerTrigger": get_max_batch_bytes(self.spark)}
        return {"path": self.path(table), "columns": SCHEMAS[table], "options": options}

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return open_feed(self.spark, self.feed(table))

    def clicks(self, streaming: bool = False) -> DataFrame:
        """Return the click events with the column names that the operators expect."""
        raw_df = self.stream("click_events") if streaming else self.read("click_events")
        return raw_df.withColumnsRenamed(CLICK_COLUMN_RENAMES)

    def clicks_in_order(self, checkpoint: JobCheckpoint) -> DataFrame:
        """Stream the click events in arrival order, which may differ from the order of the source files."""
        raw_df = read_ordered_stream(
            self.path("click_events"), SCHEMAS["click_events"], "arrival_no", checkpoint
        )
        return raw_df.withColumnsRenamed(CLICK_COLUMN_RENAMES)

    def binlog(self, streaming: bool = False) -> DataFrame:
        """Return the keyed table's binlog as change events, with invalid events flagged."""
        binlog_df = (
            self.stream("click_binlog") if streaming else self.read("click_binlog")
        )
        return validate_events(
            nest_images(binlog_df, **BINLOG_IMAGE_COLUMNS), CLICK_KEY
        )

    def snapshot(self) -> Snapshot:
        return Snapshot.stamped(lambda: self.read("click_snapshot"), "snapshot_seq")

    def timeline(self, quarantine: Sink | None = None) -> Timeline:
        """Build the keyed table's timeline. Invalid events are dropped, or written to `quarantine` if given."""
        events_df = (
            quarantine_invalid_rows(self.binlog(), quarantine)
            if quarantine
            else filter_valid(self.binlog())
        )
        snapshot = self.snapshot()
        return Timeline(snapshot.rows(), snapshot.position(), events_df, CLICK_KEY)


def no_duplicate_keys_sql(json_expr: str, *keys: str) -> str:
    """Build a DuckDB predicate that checks that each of `keys` appears at most once in a JSON object."""
    matching_keys = (
        f"list_filter(json_keys({json_expr}), lambda name: name IN {list(keys)})"
    )
    return f"len({matching_keys}) = list_unique({matching_keys})"


# Common table expressions for the keyed table's binlog. `steps` has one row per retraction or write,
# applied in order of `seq` and then `writes`.
BINLOG_VIEWS_SQL = """
WITH handoff AS (SELECT max(snapshot_seq) AS seq FROM click_snapshot),
logged AS (
    SELECT DISTINCT *,
           op IN ('c', 'r') AND after_id IS NOT NULL
           OR op = 'd' AND before_id IS NOT NULL
           OR op = 'u' AND before_id IS NOT NULL AND after_id IS NOT NULL AS is_valid
    FROM click_binlog),
steps AS (
    SELECT seq, op, false AS writes, before_id AS record_id, before_user AS user_name, before_url AS url
    FROM logged WHERE is_valid AND op IN ('u', 'd')
    UNION ALL
    SELECT seq, op, true, after_id, after_user, after_url FROM logged WHERE is_valid AND op <> 'd'),
later_steps AS (SELECT * FROM steps WHERE seq > (SELECT seq FROM handoff)),
source_steps AS (
    SELECT (SELECT seq FROM handoff) AS seq, 'r' AS op, true AS writes, record_id, user_name, url FROM click_snapshot
    UNION ALL SELECT * FROM later_steps),
source_rows AS (
    SELECT record_id, user_name, url FROM source_steps
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, writes DESC) = 1 AND writes)
"""
