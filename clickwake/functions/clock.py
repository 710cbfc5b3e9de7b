"""Arithmetic on TIMESTAMP_NTZ columns.

`date_trunc` and `timestampdiff` first convert these values to the session time zone, which shifts
timestamps that fall in a daylight saving gap. These expressions are independent of that time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.names import quoted


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    quoted_col = quoted(timestamp_col)
    return F.expr(
        f"CAST(CAST({quoted_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({quoted_col}))"
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return F.expr(
        f"({quoted(timestamp_col)} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND"
    )
