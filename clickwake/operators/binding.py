"""Bind a query's columns to a table's columns by position, like `INSERT INTO ... SELECT`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
)

from clickwake.functions.names import typed_null_sql, quoted
from clickwake.operators.screening import FailFastSink, quarantine_invalid_rows
from clickwake.tables import Batch, Relation, Sink, Table, declared_table

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


class BindingError(ValueError):
    """Raised when a query's columns are incompatible with the target table's schema."""


def _out_of_range_condition(source_type: DataType, field: StructField) -> str | None:
    """Return a SQL predicate for `source_type` values that overflow `field`, or None if they always fit."""
    target_type = field.dataType
    if source_type == target_type:
        return None
    if source_type not in _INTEGER_BITS or target_type not in _INTEGER_BITS:
        raise BindingError(
            f"column {field.name} is {target_type.simpleString()}, but is given {source_type.simpleString()}"
        )
    if _INTEGER_BITS[source_type] < _INTEGER_BITS[target_type]:
        return None
    limit = 2 ** (_INTEGER_BITS[target_type] - 1)
    return f"{quoted(field.name)} NOT BETWEEN {-limit} AND {limit - 1}"


def bind_by_position(
    df: DataFrame, table: Relation, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rename the columns of `df` by position to match the table, and validate values against its schema.

    `columns` lists the target columns to populate (all by default); the rest are null. A column count
    or type mismatch raises `BindingError` before any data is read. A row with an out-of-range value,
    or a null in a key or NOT NULL column, keeps its values and is flagged with a `_reason`.
    """
    target_columns = list(table.columns if columns is None else columns)
    if len(set(target_columns)) < len(target_columns) or not set(target_columns) <= set(
        table.columns
    ):
        raise BindingError(
            f"{target_columns} are not distinct columns of table {table.name}"
        )
    if len(df.columns) != len(target_columns):
        raise BindingError(
            f"table {table.name} takes {len(target_columns)} columns, but is given {len(df.columns)}"
        )

    renamed_df = df.toDF(*target_columns)
    typed_columns = {
        field.name
        for field in renamed_df.schema
        if not isinstance(field.dataType, NullType)
    }
    bound_df = renamed_df.selectExpr(
        *(
            quoted(field.name) if field.name in typed_columns else typed_null_sql(field)
            for field in table.schema
        )
    )
    checks = []
    for source_field, field in zip(bound_df.schema, table.schema):
        if condition := _out_of_range_condition(source_field.dataType, field):
            checks.append(f"WHEN {condition} THEN 'out_of_range'")
        if field.name in table.key or not field.nullable:
            checks.append(f"WHEN {quoted(field.name)} IS NULL THEN 'null_value'")
    return (
        bound_df.selectExpr("*", f"CASE {' '.join(checks)} END AS _reason")
        if checks
        else bound_df
    )


def insert(
    table: Table | str,
    df: DataFrame,
    columns: Sequence[str] | None = None,
    quarantine: Sink | None = None,
    batch: Batch | None = None,
) -> None:
    """Insert rows by column position into a table, given as a `Table` or by its declared name.

    Keyed tables are upserted; if several input rows share a key, the greatest row wins. Invalid rows
    go to `quarantine`. Without a quarantine sink, they fail the insert before anything is written.
    """
    table = declared_table(df.sparkSession, table)
    table.put(
        quarantine_invalid_rows(
            bind_by_position(df, table, columns), quarantine or FailFastSink(), batch
        ),
        batch,
    )
