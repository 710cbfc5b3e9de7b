"""Helpers for order-sensitive jobs: read files in order and detect out-of-order micro-batches."""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwake.session import get_max_batch_bytes
from clickwake.sources.files import stream_files
from clickwake.storage import Folder
from clickwake.streaming.progress import BatchHandler, JobCheckpoint
from clickwake.tables import Batch

RANGE_BYTES = 256 << 20


class OutOfOrderError(ValueError):
    """Raised when a row arrives after later rows have already been processed."""


def read_ordered_stream(
    path: str, schema: str | StructType, order_col: str, checkpoint: JobCheckpoint
) -> DataFrame:
    """Stream unsorted, immutable Parquet files as size-limited micro-batches in ascending `order_col` order.

    Input larger than one batch is range-partitioned once and staged in the checkpoint directory,
    with one file per range.
    """
    spark = checkpoint.spark
    max_batch_bytes = get_max_batch_bytes(checkpoint.spark)

    def stage_ranges() -> str | None:
        total_bytes = Folder(spark, path).size()
        if total_bytes <= max_batch_bytes:
            return None
        staging_path = f"{checkpoint.path}/ranges/{uuid4().hex}"
        num_partitions = math.ceil(total_bytes / min(max_batch_bytes / 2, RANGE_BYTES))
        spark.read.schema(schema).parquet(path).repartitionByRange(
            num_partitions, order_col
        ).write.parquet(staging_path)
        # Spark's file source processes files by modification time, oldest first.
        Folder(spark, staging_path).date_by_number("part-*")
        return staging_path

    if staging_path := checkpoint.remember("ranges", stage_ranges):
        return stream_files(
            spark, staging_path, schema, maxBytesPerTrigger=max_batch_bytes
        )
    return stream_files(spark, path, schema)


def with_order_check(
    handler: BatchHandler, order_col: str, checkpoint: JobCheckpoint
) -> BatchHandler:
    """Wrap a handler so that a micro-batch that is out of order on `order_col` fails before any side effects."""

    def checked_handler(batch_df: DataFrame, batch: Batch) -> None:
        def advance_high_water_mark() -> int | None:
            previous_max = checkpoint.recall(f"reached/{batch.number - 1}")
            batch_min, batch_max = batch_df.agg(
                F.min(order_col), F.max(order_col)
            ).first()
            if None not in (previous_max, batch_min) and batch_min < previous_max:
                raise OutOfOrderError(
                    f"{order_col} {batch_min} arrived after {previous_max} was handled"
                )
            return previous_max if batch_max is None else batch_max

        checkpoint.remember(f"reached/{batch.number}", advance_high_water_mark)
        handler(batch_df, batch)

    return checked_handler
