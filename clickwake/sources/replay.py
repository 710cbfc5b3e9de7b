"""A Python streaming data source that replays Parquet files at a configurable rate.

Spark's file source assigns whole files to a micro-batch. This source splits files at row group
boundaries, so a large archive can be replayed in evenly sized micro-batches.
It also serves as a template for other custom sources.
"""

from __future__ import annotations

import math
import posixpath
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickwake import storage
from clickwake.storage import Folder, resolve_arrow_path

ROWS_PER_ARROW_BATCH = 32_768


@dataclass
class _FileSplit(InputPartition):
    """A byte range of a `size`-byte file, covering the row groups that start in the same fraction of its rows."""

    path: str
    start: int
    end: int
    size: int


def _list_data_files(uri: str) -> list[tuple[str, int]]:
    fs, root = resolve_arrow_path(uri)
    root_info = fs.get_file_info(root)
    if root_info.is_file:
        return [(root_info.path, root_info.size)]
    entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
    return sorted(
        (entry.path, entry.size)
        for entry in entries
        if entry.is_file
        and not any(
            name[0] in "._" for name in posixpath.relpath(entry.path, root).split("/")
        )
    )


class _ReplayReader(DataSourceStreamReader):
    """Stream reader whose offsets are cumulative bytes across the sorted files, so planning opens no data files."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._cursor_uri = options["cursor"]
        self._bytes_per_batch = int(options["bytes_per_batch"])
        self._readers = int(options["readers"])
        self._listed: list[tuple[str, int]] | None = None
        self._offered: int | None = None

    def initialOffset(self) -> dict:
        return {"bytes": 0}

    def latestOffset(self) -> dict:
        """Advance the offset by up to one micro-batch, persisting it before it is returned.

        Spark does not pass the last offset to a restarted source, and offsets must never decrease.
        """
        fs, cursor_path = resolve_arrow_path(self._cursor_uri)
        if self._offered is None:
            fs.create_dir(cursor_path)
            markers = fs.get_file_info(pyarrow.fs.FileSelector(cursor_path))
            self._offered = max(
                (int(marker.base_name) for marker in markers), default=0
            )
        next_offset = min(
            self._offered + self._bytes_per_batch,
            sum(size for _, size in self._files()),
        )
        if next_offset > self._offered:
            fs.open_output_stream(f"{cursor_path}/{next_offset}").close()
            self._offered = next_offset
        return {"bytes": self._offered}

    def partitions(self, start: dict, end: dict) -> list[_FileSplit]:
        split_size = math.ceil(self._bytes_per_batch / self._readers)
        splits, file_offset = [], 0
        for path, size in self._files():
            lower, upper = max(start["bytes"] - file_offset, 0), min(
                end["bytes"] - file_offset, size
            )
            splits += (
                _FileSplit(path, pos, min(pos + split_size, upper), size)
                for pos in range(lower, upper, split_size)
            )
            file_offset += size
        return splits

    def read(self, partition: _FileSplit) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_arrow_path(self._uri)
        with pyarrow.parquet.ParquetFile(partition.path, filesystem=fs) as file:
            num_rows = file.metadata.num_rows
            start_row = num_rows * partition.start // partition.size
            end_row = num_rows * partition.end // partition.size
            group_sizes = (
                file.metadata.row_group(group).num_rows
                for group in range(file.num_row_groups)
            )
            group_starts = accumulate(group_sizes, initial=0)
            if row_groups := [
                group
                for group, start in enumerate(group_starts)
                if start_row <= start < end_row
            ]:
                for record_batch in file.iter_batches(
                    ROWS_PER_ARROW_BATCH, row_groups, self._schema.names
                ):
                    yield record_batch.cast(self._schema)

    def _files(self) -> list[tuple[str, int]]:
        if self._listed is None:
            self._listed = _list_data_files(self._uri)
        return self._listed


class ParquetReplayDataSource(DataSource):
    """The `parquet_replay` data source. See `replay_parquet` for its options."""

    @classmethod
    def name(cls) -> str:
        return "parquet_replay"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ReplayReader(schema, self.options)


def register_source(spark: SparkSession, source_cls: type[DataSource]) -> None:
    """Register a custom data source. Its module is pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[source_cls.__module__])
    spark.dataSource.register(source_cls)


def replay_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    cursor_path: str,
    bytes_per_batch: int,
    readers: int,
) -> DataFrame:
    """Stream the columns in `schema` from immutable Parquet files.

    A full micro-batch is split across `readers` tasks, each of which reads whole row groups. The
    source persists its offset in the shared directory `cursor_path`, so a query can be cancelled
    with `stop()` and restarted at any time.

    Spark cannot ask a Python source for its final offset, so a job without a trigger interval
    processes only one micro-batch per run. To replay everything, set a trigger interval and call
    `processAllAvailable()`.
    """
    cloudpickle.register_pickle_by_value(storage)
    register_source(spark, ParquetReplayDataSource)
    path = Folder(spark, path).uri()
    cursor_path = Folder(spark, cursor_path).uri()
    return spark.readStream.load(
        path,
        ParquetReplayDataSource.name(),
        schema,
        cursor=cursor_path,
        bytes_per_batch=bytes_per_batch,
        readers=readers,
    )
