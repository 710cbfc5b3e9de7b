"""Partition a multi-table changelog into one folder per source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwake.operators.decoding import with_source_table
from clickwake.streaming.progress import JobCheckpoint

ROUTED_COLUMNS = (
    "line_no BIGINT, src_db STRING, src_table STRING, payload STRING, route STRING"
)
REJECTS_ROUTE = "rejects"
# Maximum length of the human-readable prefix of a partition folder name.
MAX_LABEL_LENGTH = 80


def _route_folder_name(database: Column, table: Column) -> Column:
    """Return a table's partition folder name, such as `shop.click-5d41402abc4b2a76`.

    Names come from the data and may be empty, very long, or differ only in case. Hashing the
    exact names avoids collisions on any file system; the label is only for readability.
    """
    label = F.substring(
        F.regexp_replace(F.concat(database, F.lit("."), table), r"[^\w.]", "_"),
        1,
        MAX_LABEL_LENGTH,
    )
    return F.coalesce(
        F.concat(label, F.lit("-"), F.lower(F.hex(F.xxhash64(database, table)))),
        F.lit(REJECTS_ROUTE),
    )


def route_tables(
    lines: DataFrame, path: str, checkpoint: JobCheckpoint
) -> StreamingQuery:
    """Write each `(line_no, payload)` line exactly once under `path`, partitioned by source table.

    Lines without a source table go to the rejects partition. There is no shuffle, so even the
    busiest table is written by as many tasks as read it.
    """
    parsed_df = with_source_table(lines).select(
        "line_no", "src_db", "src_table", "payload"
    )
    routed_df = parsed_df.withColumn(
        "route", _route_folder_name(parsed_df["src_db"], parsed_df["src_table"])
    )
    return checkpoint.start(
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", path)
    )


def read_routed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines routed so far, including rejects."""
    return spark.read.schema(ROUTED_COLUMNS).parquet(path).drop("route")


def read_route_stream(
    spark: SparkSession, path: str, database: str, table: str
) -> DataFrame:
    """Stream one table's routed lines, reading only the files in its partition."""
    lines = spark.readStream.schema(ROUTED_COLUMNS).parquet(path)
    return lines.where(
        lines["route"] == _route_folder_name(F.lit(database), F.lit(table))
    ).select("line_no", "payload")
