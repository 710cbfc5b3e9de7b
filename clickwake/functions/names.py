"""Helpers for using column names and schemas in SQL strings."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def typed_null_sql(field: StructField) -> str:
    """Return a SQL expression for a null with the field's name and type."""
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"


def as_schema(schema: str | StructType) -> StructType:
    """Parse a DDL string such as `id BIGINT NOT NULL, url STRING`, or return a StructType unchanged."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
