"""Replication job that writes a table's initial snapshot and then its CDC log to a keyed table or print sink.

See docs/settings.md for the available settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.functions.names import quoted
from clickwake.jobs.settings import (
    REPLICATION_SETTING_KEYS,
    FEED_SETTING_KEYS,
    Settings,
    SettingsError,
    validate_setting_keys,
    open_feed,
    open_print_sink,
    open_quarantine,
    open_source,
    open_target,
)
from clickwake.operators.decoding import decode_events
from clickwake.operators.events import nest_images, validate_events
from clickwake.operators.screening import filter_valid
from clickwake.sources.snapshot import Snapshot, get_max_position
from clickwake.streaming.printing import print_table
from clickwake.streaming.progress import JobCheckpoint
from clickwake.streaming.replication import replicate, replicate_keyless

POSITION_TYPES = ("seq", "binlog")


def _is_flat_log(log_settings: Settings) -> bool:
    return "before" in log_settings


def read_log_events(
    spark: SparkSession, settings: Settings, streaming: bool = True
) -> DataFrame:
    """Read and validate CDC events from the source configured under `log`.

    For a flat log, `before` and `after` list the columns of each row image. Otherwise the log has
    JSON lines in a `payload` column: `database` and `table` select the table to replicate, and
    `position` must be one of `POSITION_TYPES`.
    """
    log_settings = settings["log"]
    required_keys = (
        {"before", "after"} if _is_flat_log(log_settings) else {"database", "table"}
    )
    validate_setting_keys(
        log_settings, required_keys, {*FEED_SETTING_KEYS, "tie", "position"}
    )
    log_df = open_feed(spark, log_settings, streaming)
    if _is_flat_log(log_settings):
        return validate_events(
            nest_images(log_df, log_settings["before"], log_settings["after"]),
            settings["key"],
        )
    if (position_type := log_settings.get("position", "seq")) not in POSITION_TYPES:
        raise SettingsError(
            f"unknown position {position_type!r}; known are {POSITION_TYPES}"
        )
    schema, key = settings["columns"], settings["key"]
    return decode_events(
        log_df,
        schema,
        key,
        log_settings["table"],
        log_settings["database"],
        binlog=position_type == "binlog",
    )


def _build_snapshot(spark: SparkSession, settings: Settings) -> Snapshot | None:
    if "source" not in settings:
        return None
    position_col = settings["source"].get("position_column")
    schema = (
        f"{settings['columns']}, {quoted(position_col)} BIGINT"
        if position_col
        else settings["columns"]
    )

    def read_source() -> DataFrame:
        return open_source(
            spark, "source", schema, settings["source"], settings["key"]
        ).read()

    if position_col:
        return Snapshot.stamped(read_source, position_col)
    return Snapshot(
        lambda: get_max_position(
            filter_valid(read_log_events(spark, settings, streaming=False))
        ),
        read_source,
    )


def _start_keyless(spark: SparkSession, settings: Settings) -> StreamingQuery:
    validate_setting_keys(
        settings,
        {"columns", "key", "changelog", "target", "progress"},
        {"source", "quarantine", "spark"},
    )
    validate_setting_keys(settings["changelog"], set(), FEED_SETTING_KEYS)
    source = (
        open_source(spark, "source", settings["columns"], settings["source"])
        if "source" in settings
        else None
    )
    return replicate_keyless(
        open_feed(spark, settings["changelog"]),
        open_target(
            spark, "target", settings["columns"], settings["target"], settings["key"]
        ),
        open_quarantine(spark, settings.get("quarantine")),
        JobCheckpoint(spark, **settings["progress"]),
        source and source.read,
    )


def start_replication(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Load the initial snapshot unless the checkpoint marks it complete, then start streaming the log.

    A source without a primary key is configured with `changelog` instead of `log`.
    """
    if "changelog" in settings:
        return _start_keyless(spark, settings)
    sink_type, unsupported_keys = (
        ("print", {"target", "where"}) if "print" in settings else ("target", set())
    )
    validate_setting_keys(
        settings,
        {"columns", "key", "log", sink_type, "progress"},
        REPLICATION_SETTING_KEYS - unsupported_keys,
    )
    events_df = read_log_events(spark, settings)
    snapshot = _build_snapshot(spark, settings)
    quarantine = open_quarantine(spark, settings.get("quarantine"))
    checkpoint = JobCheckpoint(spark, **settings["progress"])
    if sink_type == "print":
        return print_table(
            events_df,
            open_print_sink(spark, settings["print"]),
            quarantine,
            checkpoint,
            snapshot,
        )
    target = open_target(
        spark, "target", settings["columns"], settings["target"], settings["key"]
    )
    row_filter = F.expr(settings["where"]) if "where" in settings else None
    log_settings = settings["log"]
    return replicate(
        events_df,
        target,
        quarantine,
        checkpoint,
        snapshot,
        row_filter,
        log_settings.get("tie"),
        cache=not _is_flat_log(log_settings),
    )
