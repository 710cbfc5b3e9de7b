"""Storage-independent table interfaces."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from clickwake.functions.names import as_schema, quoted
from clickwake.plans.groups import deduplicate_by_key
from clickwake.plans.matching import filter_by_keys

# Optional metadata columns of a merge action (see `Table.merge`), mapped to their type and default.
ACTION_COLUMNS = {
    "_deleted": ("boolean", "false"),
    "_seq": ("long", "NULL"),
    "_tie": ("string", "''"),
}
_TABLE_REGISTRY: dict[tuple[SparkSession, str], Relation] = {}


class Batch(NamedTuple):
    """Identifies one write of a resumable job. Numbers increase per writer, so replays can be detected."""

    writer: str
    number: int


class Sink(Protocol):
    """An append destination, such as a keyless table, a journal or the console."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None: ...


class Relation(ABC):
    """A named, readable dataset with a schema and an optional key."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str | StructType,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = as_schema(columns)
        self.columns = self.schema.names
        self.key = list(key)
        if unknown_cols := [name for name in self.key if name not in self.columns]:
            raise ValueError(
                f"the key of table {self.name} names undeclared columns {unknown_cols}"
            )

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name!r}, {self.schema.simpleString()}, key={self.key})"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the declared schema."""

    def declare(self) -> None:
        """Register the table by name for SQL, `spark.table` and inserts. The view reflects this object's later writes."""
        self.read().createOrReplaceTempView(self.name)
        _TABLE_REGISTRY[self.spark, self.name.lower()] = self

    def lookup(self, keys_df: DataFrame, recent: Column | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns must be part of the table's key if it has one.

        `recent` is an additional predicate that is pushed down to the scan. Once it is true for
        a row, it must be true for every later action on that row's key.
        """
        return filter_by_keys(
            self.read() if recent is None else self.read().where(recent), keys_df
        )

    def _require_columns(self, actual_cols: Sequence[str]) -> None:
        lowercase_cols = {name.lower() for name in actual_cols}
        if missing_cols := [
            name for name in self.columns if name.lower() not in lowercase_cols
        ]:
            raise ValueError(
                f"table {self.name} is declared with columns {missing_cols}, but found only {list(actual_cols)}"
            )

    def _conformed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Conform `df` to the declared schema. Redundant casts are skipped as they would block predicate pushdown."""
        self._require_columns(df.columns)
        input_types = {field.name.lower(): field.dataType for field in df.schema}

        def build_select_expr(field: StructField) -> str:
            name = quoted(field.name)
            if input_types[field.name.lower()] == field.dataType:
                return f"{name} AS {name}"
            return f"CAST({name} AS {field.dataType.simpleString()}) AS {name}"

        return df.selectExpr(*map(build_select_expr, self.schema), *extra_exprs)


class Table(Relation):
    """A writable relation that supports one writer at a time.

    Every write is atomic, and is skipped if its `batch` has already been committed.
    """

    @abstractmethod
    def has(self, batch: Batch) -> bool:
        """Return whether this batch has been committed."""

    @abstractmethod
    def _write(self, df: DataFrame, batch: Batch | None) -> None:
        """Write rows to a keyless table, or merge actions to a keyed one."""

    def create(self) -> None:
        """Ensure that the table exists and has the declared columns."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to a keyless table, matching columns by name."""
        if self.key:
            raise ValueError(
                f"table {self.name} has a key, so rows are merged into it, not appended"
            )
        if batch is None or not self.has(batch):
            self._write(self._conformed(df), batch)
        self._refresh_name()

    def merge(self, actions: DataFrame, batch: Batch | None = None) -> None:
        """Upsert or delete rows by key. `actions` must have at most one row per key.

        An action is a table row with up to three metadata columns. `_deleted` marks a delete.
        `_seq` is the source log position, and `_tie`, an integer or an array of integers, breaks
        ties between equal positions. An action is ignored if a later one has already been applied
        to its key, so out-of-order changes are safe. An action without a position is always
        applied and leaves its key's stored position unchanged.
        """
        if not self.key:
            raise ValueError(f"table {self.name} has no key to merge by")
        if batch is None or not self.has(batch):
            self._write(self._completed(actions), batch)
        self._refresh_name()

    def put(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to a keyless table, or deduplicate them by key and upsert them into a keyed one."""
        if self.key:
            self.merge(deduplicate_by_key(self._conformed(df), self.key), batch)
        else:
            self.append(df, batch)

    def load_files(self, path: str) -> None:
        """Load existing Parquet files into the table."""
        self.put(self.spark.read.parquet(path))

    def _refresh_name(self) -> None:
        """Refresh the table's temp view, if it is registered, to reflect the current data."""
        if _TABLE_REGISTRY.get((self.spark, self.name.lower())) is self:
            self.declare()

    def _completed(self, actions: DataFrame) -> DataFrame:
        """Conform actions to the declared schema, adding defaults for missing metadata columns."""
        if "_tie" in actions.columns:
            actions = actions.withColumn(
                "_tie", _to_sortable_hex(actions.schema["_tie"])
            )
        metadata_exprs = (
            f"CAST({name if name in actions.columns else default} AS {data_type}) AS {name}"
            for name, (data_type, default) in ACTION_COLUMNS.items()
        )
        return self._conformed(actions, *metadata_exprs)


def _to_sortable_hex(field: StructField) -> Column:
    """Encode an integer or integer array as a hex string that sorts in numeric order in every backend."""
    hex_template = f"lpad(hex({{}} ^ {-(2**63)}L), 16, '0')"
    if isinstance(field.dataType, ArrayType):
        return F.expr(
            f"array_join(transform({field.name}, number -> {hex_template.format('number')}), '')"
        )
    return F.expr(hex_template.format(field.name))


def declared_table(spark: SparkSession, table: Table | str) -> Table:
    """Look up a writable table registered in this session by name. A `Table` instance is returned as is."""
    resolved = (
        _TABLE_REGISTRY.get((spark, table.lower())) if isinstance(table, str) else table
    )
    if not isinstance(resolved, Table):
        raise LookupError(f"no writable table is declared as {table}")
    return resolved
