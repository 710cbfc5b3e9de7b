"""Tables stored in a relational database and accessed over JDBC.

Spark's JDBC writer commits each partition separately and cannot update or delete. Executors
therefore write each batch to a staging table in parallel, and a single database transaction then
applies it to the target. That transaction also updates two metadata tables: `<table>_batches`
holds each writer's last batch, and `<table>_positions` holds each key's latest source position.
An existing target table needs only the declared columns.

Databases cannot index long text, and may ignore case and trailing spaces in comparisons. Tables
created here with a string key column therefore get an extra key digest column as their primary key.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from clickwake.functions.names import as_schema, quoted
from clickwake.tables.base import Batch, Table
from clickwake.tables.database import KEY_TEXT_TYPE, Connection, Database
from clickwake.tables.ranges import (
    build_balanced_predicates,
    build_digest_predicates,
    build_text_predicates,
)

log = logging.getLogger(__name__)

FETCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3
KEY_DIGEST_COLUMN = "_key"


class JdbcTable(Table):
    """A table backed by the database table `table`, which is created on first write if it does not exist.

    `connections` limits the number of parallel readers and writers, and `flush_rows` is the JDBC
    batch size for writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str | StructType,
        database: Database,
        table: str | None = None,
        key: Sequence[str] = (),
        flush_rows: int | None = None,
        connections: int = 8,
    ):
        super().__init__(spark, name, columns, key)
        self.database = database
        self.table = table or name
        self.flush_rows = flush_rows
        self.connections = connections
        self._batches = f"{self.table}_batches"
        self._positions = f"{self.table}_positions"

    def read(self) -> DataFrame:
        """Read in parallel, range-partitioned on the key, or on any columns for a keyless table.

        Partitions are read at different times, so a row could move between ranges of a non-key column.
        """
        with self.database.connect(self.spark) as connection:
            predicates = self._ranges(connection, self._stored_names(connection))
        properties = self.database.properties(
            fetchsize=FETCH_SIZE, preferTimestampNTZ="true"
        )
        df = self.spark.read.jdbc(
            self.database.url, self.table, predicates=predicates, properties=properties
        )
        return self._conformed(df)

    def create(self) -> None:
        with self.database.connect(self.spark) as connection:
            self._prepare(connection)

    def has(self, batch: Batch) -> bool:
        with self.database.connect(self.spark) as connection:
            if connection.columns_of(self._batches) is None:
                return False
            writer_col, number_col = map(connection.quoted, Batch._fields)
            query = f"SELECT {number_col} FROM {self._batches} WHERE {writer_col} = ? AND {number_col} >= ?"
            return bool(connection.integers(query, *batch))

    def _refresh_name(self) -> None:
        """Do nothing, as the temp view re-reads the database on every query."""

    def _of_type(self, names: Sequence[str], type_class: type) -> list[str]:
        return [
            name for name in names if isinstance(self.schema[name].dataType, type_class)
        ]

    def _ranges(
        self, connection: Connection, db_cols: dict[str, str]
    ) -> list[str] | None:
        if self.connections == 1:
            return None
        if KEY_DIGEST_COLUMN in db_cols:
            return build_digest_predicates(db_cols[KEY_DIGEST_COLUMN], self.connections)
        integer_cols, string_cols = (
            [
                db_cols[name]
                for name in self._of_type(self.key or self.columns, type_class)
            ]
            for type_class in (IntegralType, StringType)
        )
        if integer_cols:
            return build_balanced_predicates(
                connection, self.table, integer_cols[0], self.connections, string_cols
            )
        if string_cols and self.key:
            return build_text_predicates(
                self.database, connection, self.table, string_cols[0], self.connections
            )
        return None

    def _prepare(self, connection: Connection) -> dict[str, str]:
        if self._of_type(self.key, StringType):
            self._ensure(
                connection,
                self.table,
                StructType(list(self.schema)).add(KEY_DIGEST_COLUMN, "string"),
                [KEY_DIGEST_COLUMN],
            )
        else:
            self._ensure(connection, self.table, self.schema, self.key)
        return self._stored_names(connection)

    def _write(self, df: DataFrame, batch: Batch | None) -> None:
        with self.database.connect(self.spark) as connection:
            db_cols = self._prepare(connection)
        if KEY_DIGEST_COLUMN in db_cols:
            key_strings = F.array(
                *(F.col(quoted(name)).cast("string") for name in self.key)
            )
            df = df.withColumn(KEY_DIGEST_COLUMN, F.sha2(F.to_json(key_strings), 256))
        key_schema = StructType(
            [
                df.schema[name]
                for name in (
                    [KEY_DIGEST_COLUMN] if KEY_DIGEST_COLUMN in db_cols else self.key
                )
            ]
        )
        with self._staged(df, key_schema) as staging, self.database.connect(
            self.spark
        ) as connection:
            if batch:
                self._ensure(
                    connection,
                    self._batches,
                    as_schema("writer STRING, number BIGINT"),
                    ["writer"],
                )
            if self.key:
                positions_schema = StructType(
                    [*key_schema, df.schema["_seq"], df.schema["_tie"]]
                )
                self._ensure(
                    connection, self._positions, positions_schema, key_schema.names
                )
            with connection.transaction():
                if self.key:
                    self._advance_positions(connection, staging, key_schema)
                    self._change_existing_rows(connection, staging, key_schema, db_cols)
                insert_list = ", ".join(db_cols.values())
                select_list = ", ".join(map(connection.quoted, db_cols))
                connection.execute(
                    f"INSERT INTO {self.table} ({insert_list}) SELECT {select_list} FROM {staging}"
                )
                if batch:
                    self._record(connection, batch)

    def _record(self, connection: Connection, batch: Batch) -> None:
        connection.execute(
            f"DELETE FROM {self._batches} WHERE {connection.quoted('writer')} = ?",
            batch.writer,
        )
        connection.execute(f"INSERT INTO {self._batches} VALUES (?, ?)", *batch)

    def _advance_positions(
        self, connection: Connection, staging: str, key_schema: StructType
    ) -> None:
        """Delete stale actions from the staging table and record the positions of the remaining ones."""
        quoted_cols = {
            name: connection.quoted(name)
            for name in [*key_schema.names, "_seq", "_tie"]
        }
        positions = self._positions
        seq = quoted_cols["_seq"]
        tie = quoted_cols["_tie"]
        join_condition = _key_join_condition(
            key_schema, {staging: quoted_cols, positions: quoted_cols}
        )
        has_position = f"{staging}.{seq} IS NOT NULL"
        is_stale = f"{positions}.{seq} > {staging}.{seq} OR {positions}.{seq} = {staging}.{seq} AND {positions}.{tie} > {staging}.{tie}"
        connection.execute(
            f"DELETE FROM {staging} WHERE EXISTS (SELECT 1 FROM {positions} WHERE {join_condition} AND ({is_stale}))"
        )
        connection.execute(
            self.database.delete_joined(
                positions, staging, join_condition, has_position
            )
        )
        connection.execute(
            f"INSERT INTO {positions} SELECT {', '.join(quoted_cols.values())} FROM {staging} WHERE {has_position}"
        )

    def _change_existing_rows(
        self,
        connection: Connection,
        staging: str,
        key_schema: StructType,
        db_cols: dict[str, str],
    ) -> None:
        """Apply deletes and updates, leaving only inserts in the staging table, which drives every join.

        Rows are updated in place to preserve their undeclared columns and any references to them.
        """
        staging_cols = {name: connection.quoted(name) for name in db_cols}
        table = self.table
        is_deleted = f"{staging}.{connection.quoted('_deleted')}"
        join_condition = _key_join_condition(
            key_schema, {staging: staging_cols, table: db_cols}
        )
        connection.execute(
            self.database.delete_joined(table, staging, join_condition, is_deleted)
        )
        non_key_fields = (field for field in self.schema if field.name not in self.key)
        if values := {
            db_cols[f.name]: self.database.unstaged(
                f"{staging}.{staging_cols[f.name]}", f.dataType
            )
            for f in non_key_fields
        }:
            connection.execute(
                self.database.update_joined(table, staging, join_condition, values)
            )
        connection.execute(
            f"DELETE FROM {staging} WHERE {is_deleted} OR EXISTS (SELECT 1 FROM {table} WHERE {join_condition})"
        )

    @contextmanager
    def _staged(self, df: DataFrame, key_schema: StructType) -> Iterator[str]:
        """Write each row exactly once to a new staging table, yield its name and drop it on exit.

        If an executor is lost just after a task commits, the task is retried and writes its rows
        twice. Row IDs are used to detect these duplicates, and the batch is then staged again.
        """
        df_with_ids = df.withColumn("_row", F.monotonically_increasing_id())
        comparison_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in [*key_schema.names, "_tie"]
        ]
        properties = self.database.properties(
            batchsize=self.flush_rows,
            numPartitions=self.connections,
            createTableOptions=self.database.table_options,
            createTableColumnTypes=", ".join(
                f"{quoted(name)} {KEY_TEXT_TYPE}" for name in comparison_cols
            )
            or None,
        )
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging = f"{self.table}_stage_{uuid4().hex[:12]}"
            try:
                df_with_ids.write.jdbc(
                    self.database.url, staging, properties=properties
                )
                if self._holds_rows_once(staging):
                    yield staging
                    return
                log.warning(
                    "a retried task doubled rows for table %s; staging them again",
                    self.name,
                )
            finally:
                with self.database.connect(self.spark) as connection:
                    if connection.columns_of(staging) is not None:
                        connection.execute(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"retried tasks doubled rows in {MAX_STAGING_ATTEMPTS} attempts to write table {self.name}"
        )

    def _holds_rows_once(self, staging: str) -> bool:
        with self.database.connect(self.spark) as connection:
            query = f"SELECT COUNT(*), COUNT(DISTINCT {connection.quoted('_row')}) FROM {staging}"
            [(row_count, distinct_count)] = connection.integers(query)
        return row_count == distinct_count

    def _stored_names(self, connection: Connection) -> dict[str, str]:
        """Map each declared column, and the key digest if present, to its quoted identifier in the database's casing."""
        actual_cols = connection.columns_of(self.table)
        if actual_cols is None:
            raise LookupError(f"the database has no table {self.table}")
        self._require_columns(actual_cols)
        cols_by_lowercase = {name.lower(): name for name in actual_cols}
        names = (
            [*self.columns, KEY_DIGEST_COLUMN]
            if self.key and KEY_DIGEST_COLUMN in cols_by_lowercase
            else self.columns
        )
        return {
            name: connection.quoted(cols_by_lowercase[name.lower()]) for name in names
        }

    def _ensure(
        self, connection: Connection, table: str, schema: StructType, key: Sequence[str]
    ) -> None:
        if connection.columns_of(table) is not None:
            return
        columns = [
            f"{connection.quoted(f.name)} {self.database.column_type(f.dataType, f.name in [*key, '_tie'])}"
            + (" NOT NULL" if f.name in key else "")
            for f in schema
        ]
        key_list = ", ".join(map(connection.quoted, key))
        # A primary key on free-form text would treat 'Bob' and 'Bob ' as duplicates.
        string_key_cols = self._of_type(
            [name for name in key if name in self.key], StringType
        )
        if key and not string_key_cols:
            columns.append(f"PRIMARY KEY ({key_list})")
        connection.execute(
            f"CREATE TABLE {table} ({', '.join(columns)}) {self.database.table_options}"
        )
        if string_key_cols:
            connection.execute(
                f"CREATE INDEX key_{uuid4().hex[:20]} ON {table} ({key_list})"
            )


def _key_join_condition(
    key_schema: StructType, cols_by_table: dict[str, dict[str, str]]
) -> str:
    """Build the condition that joins two tables on the key; `cols_by_table` holds each table's quoted identifiers."""
    conditions = []
    for field in key_schema:
        left, right = (
            f"{table}.{quoted_cols[field.name]}"
            for table, quoted_cols in cols_by_table.items()
        )
        conditions.append(f"{left} = {right}")
        if isinstance(field.dataType, StringType):
            # Most databases ignore trailing spaces when comparing strings.
            conditions.append(f"LENGTH({left}) = LENGTH({right})")
    return " AND ".join(conditions)
