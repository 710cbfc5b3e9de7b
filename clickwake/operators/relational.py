"""Select and filter helpers that guard against two causes of silently incorrect results.

Spark resolves an unknown column named `user` to the session's login name, and a database's
collation may ignore case or trailing spaces when comparing strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CURRENT_USER_MARKER = '"class":"org.apache.spark.sql.catalyst.expressions.CurrentUser"'


class UnknownColumnError(LookupError):
    """Raised when a query references a column that doesn't exist in its tables."""


def _reject_current_user(df: DataFrame) -> DataFrame:
    if _CURRENT_USER_MARKER in df._jdf.queryExecution().analyzed().toJSON():
        raise UnknownColumnError(
            "no column is called user; the query would read the login name instead"
        )
    return df


def sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a query against registered views and the DataFrames in `tables`, referenced as `{name}`."""
    return _reject_current_user(spark.sql(query, **tables))


def select(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Like `DataFrame.select`, but raise on any unknown column, including `user`."""
    return _reject_current_user(df.select(*columns))


def where(df: DataFrame, condition: str | Column) -> DataFrame:
    """Like `DataFrame.where`, but raise on any unknown column, including `user`."""
    return _reject_current_user(df.where(condition))


def where_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` exactly equals `value`. Nulls never match.

    The equality predicate is pushed down to the data source, whose collation may allow inexact
    matches. Spark therefore rechecks it in a form that is neither pushed down nor optimized away.
    """
    return df.where(
        (df[column] == value) & F.array_contains(F.array(df[column]), value)
    )
