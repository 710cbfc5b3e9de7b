"""Open tables, streams and sinks from settings, such as the sections of a TOML file."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence, Set
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.operators import relational
from clickwake.operators.screening import FailFastSink
from clickwake.sources.files import stream_files
from clickwake.sources.generator import generate_click_stream
from clickwake.tables import (
    Console,
    Database,
    JdbcTable,
    Journal,
    ParquetFiles,
    ParquetTable,
    Relation,
    Sink,
    Table,
    TextLog,
)

Settings = Mapping[str, Any]

FEED_SETTING_KEYS = {"format", "path", "columns", "options", "select"}
# The replicate, copy and repair jobs share one settings file.
REPLICATION_SETTING_KEYS = set(
    "columns key source target log changelog where print quarantine progress spark".split()
)


class SettingsError(ValueError):
    """Raised when a required job setting is missing or an unknown one is given."""


def validate_setting_keys(
    settings: Settings, required_keys: Set[str], optional_keys: Set[str]
) -> None:
    """Reject missing and unknown keys, so that a misspelled optional setting is not silently ignored."""
    if unknown_keys := settings.keys() - required_keys - optional_keys:
        raise SettingsError(
            f"unknown settings {sorted(unknown_keys)}; known here are {sorted(required_keys | optional_keys)}"
        )
    if missing_keys := required_keys - settings.keys():
        raise SettingsError(f"missing settings {sorted(missing_keys)}")


def open_table(
    spark: SparkSession,
    name: str,
    schema: str,
    settings: Settings,
    key: Sequence[str] = (),
) -> Table:
    """Open the Parquet table at `path`, or the database table `table` at the JDBC `url`.

    JDBC credentials are `user` and either `password` or `password_env`, the name of an environment
    variable containing the password. Remaining settings are passed to `ParquetTable` or `JdbcTable`.
    """
    table_kwargs = dict(settings)
    if "url" not in table_kwargs:
        return ParquetTable(spark, name, schema, key=key, **table_kwargs)
    password = (
        os.environ[table_kwargs.pop("password_env")]
        if "password_env" in table_kwargs
        else table_kwargs.pop("password", None)
    )
    database = Database(
        table_kwargs.pop("url"),
        table_kwargs.pop("user", None),
        password,
        table_kwargs.pop("options", {}),
    )
    return JdbcTable(spark, name, schema, database, key=key, **table_kwargs)


def open_target(
    spark: SparkSession,
    name: str,
    schema: str,
    settings: Settings,
    key: Sequence[str] = (),
) -> Table:
    """Open a target table, creating it if it does not exist."""
    table = open_table(spark, name, schema, settings, key)
    table.create()
    return table


def open_source(
    spark: SparkSession,
    name: str,
    schema: str,
    settings: Settings,
    key: Sequence[str] = (),
) -> Relation:
    """Open an existing source table, or the plain Parquet files at the path given by `files`."""
    if "files" in settings:
        validate_setting_keys(settings, {"files"}, {"position_column"})
        return ParquetFiles(spark, name, schema, settings["files"], key)
    table_settings = {
        setting: value
        for setting, value in settings.items()
        if setting != "position_column"
    }
    table = open_table(spark, name, schema, table_settings, key)
    # Treating a mistyped path as an empty table would cause a repair to delete every row in the target.
    if isinstance(table, ParquetTable) and not table.journal.parts():
        raise LookupError(
            f"there is no table at {table.journal.path}; plain Parquet is read with `files`"
        )
    return table


def open_feed(
    spark: SparkSession, settings: Settings, streaming: bool = True
) -> DataFrame:
    """Read a source in streaming or batch mode using its `format`, `path`, `columns` and `options` settings.

    `select` lists SQL expressions that project the rows to the schema the job expects. The
    `generator` format produces synthetic clicks.
    """
    source_format = settings.get("format", "parquet")
    options = settings.get("options", {})
    path = settings.get("path")
    schema = settings.get("columns")
    if source_format == "generator":
        df = generate_click_stream(spark, **options)
    elif not streaming:
        df = spark.read.load(path, source_format, schema, **options)
    elif path:
        df = stream_files(spark, path, schema, source_format, **options)
    else:
        df = spark.readStream.load(format=source_format, schema=schema, **options)
    return (
        relational.select(df, *map(F.expr, settings["select"]))
        if "select" in settings
        else df
    )


def open_quarantine(spark: SparkSession, settings: Settings | None) -> Sink:
    """Open the quarantine table at `path`. If none is configured, any invalid row fails the job."""
    return Journal(spark, settings["path"]) if settings else FailFastSink()


def open_print_sink(spark: SparkSession, settings: Settings) -> Sink:
    """Open the text log at `path`, or a console sink if no path is set."""
    validate_setting_keys(settings, set(), {"path", "order"})
    return TextLog(spark, settings["path"]) if "path" in settings else Console()
