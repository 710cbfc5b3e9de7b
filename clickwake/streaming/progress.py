"""Checkpointing and query startup for streaming jobs."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickwake.storage import Folder
from clickwake.tables import Batch, ParquetTable

BatchHandler = Callable[[DataFrame, Batch], None]
Value = TypeVar("Value")

DEFAULT_STREAMING_CONF = {
    # Let AQE coalesce the partitions of a small cached micro-batch, so it writes fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Counts never expire, so use RocksDB to let state grow beyond the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class JobCheckpoint:
    """A job's checkpoint directory on shared storage. A job restarted on it resumes where it stopped.

    The directory is also Spark's checkpoint location, so the writer ID and batch IDs stay in sync.
    With a trigger interval `every`, such as "10 seconds", the job runs until it is stopped. Without
    one, it processes all available input and terminates.
    """

    def __init__(self, spark: SparkSession, path: str, every: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.every = every
        self._state: dict[str, ParquetTable] = {}

    def of(self, job_name: str) -> JobCheckpoint:
        """Return a separate, nested checkpoint for one of several concurrent jobs."""
        return JobCheckpoint(self.spark, f"{self.path}/{job_name}", self.every)

    def remember(self, name: str, compute: Callable[[], Value]) -> Value:
        """Compute and persist a small value on the first run, and return the stored value on later runs."""
        folder = Folder(self.spark, self.path)
        filename = f"{name}.json"
        if folder.has(filename):
            return json.loads(folder.read(filename))
        value = compute()
        folder.create(filename, json.dumps(value))
        return value

    def recall(self, name: str) -> object:
        """Return the value persisted by `remember`, or None if there is none."""
        folder = Folder(self.spark, self.path)
        filename = f"{name}.json"
        return json.loads(folder.read(filename)) if folder.has(filename) else None

    @functools.cached_property
    def writer(self) -> str:
        """The writer ID used for idempotent table writes. It is regenerated if the checkpoint is lost."""
        return self.remember("writer", lambda: uuid4().hex)

    @property
    def opening_batch(self) -> Batch:
        """The batch used for one-time initialization before the stream's first micro-batch."""
        return Batch(self.writer, -1)

    def state_table(
        self, name: str, schema: str | StructType, key_cols: Sequence[str] = ()
    ) -> ParquetTable:
        """Return a table for state that the job must join against, which Spark's state store does not support."""
        if name not in self._state:
            self._state[name] = ParquetTable(
                self.spark, name, schema, f"{self.path}/tables/{name}", key_cols
            )
        return self._state[name]

    def start(self, stream_writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _with_default_conf(self.spark, DEFAULT_STREAMING_CONF):
            return (
                stream_writer.option("checkpointLocation", self.path)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        writer_id = self.writer
        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                lambda df, batch_id: handler(df, Batch(writer_id, batch_id))
            )
        )

    def chain(
        self,
        upstream_query: StreamingQuery,
        start_downstream: Callable[[], StreamingQuery],
    ) -> list[StreamingQuery]:
        """Start a downstream query: immediately if a trigger interval is set, otherwise after the upstream one ends."""
        if not self.every:
            await_all(upstream_query)
        return [upstream_query, start_downstream()]


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the session config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
