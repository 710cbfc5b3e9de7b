"""Streaming source for landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickwake.storage import Folder

# By default, Spark ignores late-arriving files modified more than a week before the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def stream_files(
    spark: SparkSession,
    path: str,
    columns: str | StructType,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema.

    `options` are passed to Spark's file source; `maxBytesPerTrigger` limits the micro-batch size.
    """
    if Folder(spark, path).is_single_file():
        # Spark only streams from directories and glob patterns, so turn the file name into a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.load(
        path, file_format, columns, **{**NO_FILE_AGE_LIMIT_OPTIONS, **options}
    )
