"""Scratch storage for a single query run."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickwake.jobs.settings import Settings, open_target
from clickwake.storage import new_scratch_path
from clickwake.streaming.ingest import append_stream
from clickwake.streaming.progress import JobCheckpoint, await_all
from clickwake.tables import Journal, ParquetTable, Table, TextLog

DATABASE_CONF_KEY = "spark.clickwake.database"
WORKSPACE_CONF_KEY = "spark.clickwake.workspace"


class Workspace:
    """A new folder under `spark.checkpoint.dir`, or the one that `spark.clickwake.workspace` names.

    Click tables and their copies are kept there too, unless the session names a database for them
    in `spark.clickwake.database.url`, with `.user` and `.password`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = spark.conf.get(WORKSPACE_CONF_KEY, None) or new_scratch_path(
            spark, "query"
        )
        self._suffix = sha256(self._root.encode()).hexdigest()[:12]

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table_settings(self, name: str) -> Settings:
        url = self.spark.conf.get(f"{DATABASE_CONF_KEY}.url", None)
        if not url:
            return {"path": self.path(name)}
        credentials = {
            field: self.spark.conf.get(f"{DATABASE_CONF_KEY}.{field}", None)
            for field in ("user", "password")
        }
        return {"url": url, "table": f"{name}_{self._suffix}", **credentials}

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        starting_as: str | None = None,
        **options: object,
    ) -> Table:
        """Create a table with the given schema, either empty or seeded from the Parquet files at `starting_as`."""
        table = open_target(
            self.spark, name, schema, {**self.table_settings(name), **options}, key
        )
        if starting_as:
            table.load_files(starting_as)
        return table

    def result_table(
        self, schema: str | StructType, key: Sequence[str] = ()
    ) -> ParquetTable:
        """Create an empty table for query results. Its key columns may be null."""
        return ParquetTable(self.spark, "result", schema, self.path("result"), key)

    def quarantine(self) -> Journal:
        return Journal(self.spark, self.path("quarantine"))

    def text_log(self) -> TextLog:
        return TextLog(self.spark, self.path("printed"))

    def progress(self, every: str | None = None) -> JobCheckpoint:
        return JobCheckpoint(self.spark, self.path("progress"), every)

    def job_settings(self) -> Settings:
        return {
            "quarantine": {"path": self.path("quarantine")},
            "progress": {"path": self.path("progress")},
        }

    def store(self, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Write `df` to the result table and read it back. Rows must be unique on `key`, if given."""
        result = self.result_table(df.schema, key)
        (result.merge if key else result.append)(df)
        return result.read()

    def consume(self, stream_df: DataFrame) -> DataFrame:
        """Append all available data from a stream to the result table and read it back."""
        result = self.result_table(stream_df.schema)
        await_all(append_stream(stream_df, result, self.progress()))
        return result.read()
