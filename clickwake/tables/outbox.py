"""A directory-based outbox that streams rows from one job to downstream jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickwake.functions.names import as_schema
from clickwake.session import get_max_batch_bytes
from clickwake.sources.files import stream_files
from clickwake.storage import Folder
from clickwake.tables.base import Batch


class Outbox:
    """Deliver each appended row to consumers exactly once, unordered. Producer and consumers can stop independently.

    Each batch is staged, recorded in a commit marker, and only then published by moving its files.
    Replaying a batch completes an interrupted move.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str | StructType):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = as_schema(columns)
        self._sent = Folder(spark, f"{self._path}/sent")
        self._sent.make()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        markers = Folder(self._spark, f"{self._path}/batches")
        staging_id = uuid4().hex
        marker_name = f"{batch.writer}-{batch.number}" if batch else staging_id
        if not markers.has(marker_name):
            df.to(self._schema).write.parquet(f"{self._path}/drafts/{staging_id}")
            markers.create(marker_name, staging_id)
        Folder(
            self._spark, f"{self._path}/drafts/{markers.read(marker_name)}"
        ).move_into(self._sent, "part-*")

    def follow(self) -> DataFrame:
        return stream_files(
            self._spark,
            self._sent.uri(),
            self._schema,
            maxBytesPerTrigger=get_max_batch_bytes(self._spark),
        )
