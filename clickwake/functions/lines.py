"""Format rows as text for printing. Values are not escaped or truncated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("null"))


def change_line(op: Column, *values: Column) -> Column:
    """Format a changelog row as `+I[7, Bob, ./start]`."""
    return F.concat(
        op, F.lit("["), F.concat_ws(", ", *map(_format_value, values)), F.lit("]")
    )


def format_click(user: Column, url: Column, click_id: Column) -> Column:
    """Format a click as `Event{user='Bob', url='./start', id=7}`."""
    return F.concat(
        F.lit("Event{user='"),
        _format_value(user),
        F.lit("', url='"),
        _format_value(url),
        F.lit("', id="),
        _format_value(click_id),
        F.lit("}"),
    )
