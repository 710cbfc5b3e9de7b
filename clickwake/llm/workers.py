"""Run this package's Python code on Spark workers with bounded memory usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from clickwake.storage import Folder, create_temp_folder

PACKAGE_DIR = Path(__file__).parent.parent
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 2 << 20
MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_ROWS = 10_000

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets it.

    Spark's default batch holds tens of megabytes of documents, and both the JVM and Python keep
    several such buffers. The setting must persist after this call because it is read at execution time.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, ARROW_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _PREPARED_CONTEXTS or not PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    folder = Folder(spark, create_temp_folder(spark, "code"))
    filename = f"{PACKAGE_DIR.name}-{uuid4().hex}.zip"
    folder.create(filename, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{filename}")
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each row, converting only one row at a time to Python objects."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, spark_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's rows as dicts through `func`, which yields tuples matching the DDL `schema`."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(results: list[Sequence]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*results)], schema=arrow_schema
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_size = [], 0
        for result in func(
            row for batch in split_batches(batches) for row in batch.to_pylist()
        ):
            results.append(result)
            buffered_size += sum(
                len(value) for value in result if isinstance(value, str | bytes)
            )
            if buffered_size >= MAX_BATCH_BYTES or len(results) >= MAX_BATCH_ROWS:
                yield to_record_batch(results)
                results, buffered_size = [], 0
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(apply, schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively split batches in half until each fits in `MAX_BATCH_BYTES` or has a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
            yield from split_batches(
                [batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]]
            )
        elif batch.num_rows:
            yield batch


class MemoCache(dict):
    """Memoise a function's results for short string keys. A cache hit runs no Python code.

    When the cache is full, the newest quarter is evicted, since frequent keys tend to appear early.
    """

    LONGEST_KEY = 64

    def __init__(self, func: Callable, capacity: int):
        super().__init__()
        self._function = func
        self._capacity = capacity

    def __missing__(self, key: str):
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4):
                    self.popitem()
            self[key] = value
        return value
