"""Direct database connections for statements that Spark's JDBC source cannot execute."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

# Column type for text that is indexed and compared. Its width only limits keys of externally created tables.
KEY_TEXT_TYPE = "VARCHAR(768)"
# Column types for arbitrary-length text, by the product name in the JDBC URL. The default is TEXT.
LONG_TEXT_TYPES = {"derby": "VARCHAR(32672)", "mysql": "LONGTEXT"}
# Table options that make text comparison case-sensitive where it is not by default.
BINARY_COLLATION_OPTIONS = {"mysql": "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"}


@dataclass(frozen=True, repr=False)
class Database:
    """Database connection settings. `options` are passed through to Spark's JDBC source.

    The URL can also contain credentials, so all fields are omitted from the repr. Spark redacts
    the `url` and `password` options in its plans and logs.
    """

    url: str
    user: str | None = None
    password: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __repr__(self) -> str:
        return f"Database({self.product})"

    @property
    def product(self) -> str:
        return self.url.split(":")[1]

    @property
    def table_options(self) -> str:
        return BINARY_COLLATION_OPTIONS.get(self.product, "")

    def properties(self, **defaults: object) -> dict[str, str]:
        """Return connection properties for Spark's JDBC reader and writer, omitting unset values."""
        merged = {
            **defaults,
            **self.options,
            "user": self.user,
            "password": self.password,
        }
        return {name: str(value) for name, value in merged.items() if value is not None}

    def column_type(self, data_type: DataType, used_in_comparison: bool) -> str:
        match data_type:
            case StringType():
                return (
                    KEY_TEXT_TYPE
                    if used_in_comparison
                    else LONG_TEXT_TYPES.get(self.product, "TEXT")
                )
            case DoubleType():
                return "DOUBLE PRECISION"
            case TimestampNTZType():
                return "DATETIME(6)" if self.product == "mysql" else "TIMESTAMP"
            case (
                BooleanType()
                | ShortType()
                | IntegerType()
                | LongType()
                | DecimalType()
                | DateType()
            ):
                return data_type.simpleString().upper()
        raise TypeError(
            f"databases differ on the type {data_type.simpleString()}, so create the table beforehand"
        )

    def unstaged(self, column: str, data_type: DataType) -> str:
        """Return the SQL to read a staging column. Derby stages text as a CLOB, which its MERGE cannot handle."""
        is_clob = self.product == "derby" and isinstance(data_type, StringType)
        return f"CAST({column} AS {LONG_TEXT_TYPES['derby']})" if is_clob else column

    def delete_joined(
        self, table: str, source: str, on: str, condition: str = "1 = 1"
    ) -> str:
        """Build a statement that joins `source` to `table` and deletes the matched rows that satisfy `condition`."""
        if self.product == "mysql":
            return (
                f"DELETE {table} FROM {source} JOIN {table} ON {on} WHERE {condition}"
            )
        return f"MERGE INTO {table} USING {source} ON {on} WHEN MATCHED AND {condition} THEN DELETE"

    def update_joined(
        self, table: str, source: str, on: str, values: Mapping[str, str]
    ) -> str:
        """Build a statement that joins `source` to `table` and sets `values` on the matched rows."""
        if self.product == "mysql":
            set_clause = ", ".join(
                f"{table}.{column} = {value}" for column, value in values.items()
            )
            return f"UPDATE {source} JOIN {table} ON {on} SET {set_clause}"
        set_clause = ", ".join(
            f"{column} = {value}" for column, value in values.items()
        )
        return f"MERGE INTO {table} USING {source} ON {on} WHEN MATCHED THEN UPDATE SET {set_clause}"

    def row_after(self, offset: int) -> str:
        """Build the clause that selects the single row at `offset` in an ordered query."""
        if self.product == "mysql":
            return f"LIMIT 1 OFFSET {offset}"
        return f"OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Open a connection through Spark's connection factory, so it uses the same JDBC driver classes as Spark."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        scala_properties = spark._jvm.PythonUtils.toScalaMap(self.properties())
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        with closing(
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        ) as handle:
            yield Connection(handle)


class Connection:
    """An open JDBC connection, used only for statements and small aggregates, never to transfer table rows."""

    def __init__(self, handle):
        self._handle = handle
        self._quote = handle.getMetaData().getIdentifierQuoteString()

    def quoted(self, name: str) -> str:
        return self._quote + name.replace(self._quote, 2 * self._quote) + self._quote

    def execute(self, sql: str, *params: object) -> None:
        with self._prepared(sql, params) as statement:
            statement.execute()

    def texts(self, sql: str, *params: object) -> list[tuple[str | None, ...]]:
        with self._prepared(sql, params) as statement:
            result_set = statement.executeQuery()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(result_set.getString(index) for index in column_indexes)
                for _ in iter(result_set.next, False)
            ]

    def integers(self, sql: str, *params: object) -> list[tuple[int | None, ...]]:
        """Run a query whose columns are all integers and return its rows."""
        return [
            tuple(None if text is None else int(text) for text in row)
            for row in self.texts(sql, *params)
        ]

    def columns_of(self, table: str) -> list[str] | None:
        """Return a table's column names in the database's casing, or None if the table does not exist."""
        try:
            with self._prepared(f"SELECT * FROM {table} WHERE 1 = 0", ()) as statement:
                metadata = statement.executeQuery().getMetaData()
                return [
                    metadata.getColumnName(index + 1)
                    for index in range(metadata.getColumnCount())
                ]
        except Py4JJavaError as error:
            # SQLSTATE class 42 covers unknown identifiers; anything else is a real failure.
            if (error.java_exception.getSQLState() or "").startswith("42"):
                return None
            raise

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._handle.setAutoCommit(False)
        try:
            yield
            self._handle.commit()
        except BaseException:
            self._handle.rollback()
            raise
        finally:
            self._handle.setAutoCommit(True)

    @contextmanager
    def _prepared(self, sql: str, params: tuple):
        with closing(self._handle.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, 1):
                statement.setObject(index, value)
            yield statement
