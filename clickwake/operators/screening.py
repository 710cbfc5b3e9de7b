"""Validate rows and quarantine the invalid ones.

Every check in this library adds a `_reason` column, which is null for valid rows. Checks are plain
projections, so they also work on streams. `quarantine_invalid_rows` then separates valid rows from
invalid ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickwake.functions.names import quoted
from clickwake.tables import Batch, Sink


class RejectedRowsError(ValueError):
    """Raised when a fail-fast job encounters an invalid row."""


class FailFastSink:
    """A replacement for a quarantine table that fails the job on any invalid row."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        for row in df.take(1):
            raise RejectedRowsError(f"refusing a row for {row['_reason']}: {row}")


def validate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Set `_reason` on rows with a null in any key column."""
    null_key_sql = " OR ".join(f"{quoted(name)} IS NULL" for name in key_cols)
    return df.selectExpr("*", f"IF({null_key_sql}, 'bad_key', NULL) AS _reason")


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("_reason IS NULL").drop("_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("_reason IS NOT NULL")


def quarantine_invalid_rows(
    validated_df: DataFrame, quarantine: Sink, batch: Batch | None = None
) -> DataFrame:
    """Write invalid rows and their rejection reasons to `quarantine`, and return the valid rows.

    A check that can never reject a row omits `_reason`, which avoids an extra scan.
    """
    if "_reason" not in validated_df.columns:
        return validated_df
    if not filter_rejected(validated_df).isEmpty():
        quarantine.append(filter_rejected(validated_df), batch)
    return filter_valid(validated_df)
