"""Integrity checks for unenforced key constraints and sequence counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.names import quoted
from clickwake.plans.ordered import KeyedOrder
from clickwake.plans.reuse import materialized


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return null and duplicate keys with their `row_count` and number of distinct rows (`variants`)."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*key_cols).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("variants")
    )
    return key_counts.where(
        " OR ".join(
            ["row_count > 1", *(f"{quoted(name)} IS NULL" for name in key_cols)]
        )
    )


def _find_run_boundaries(counter_values: DataFrame) -> DataFrame:
    """Return each producer's values that may start (`opens`) or end a consecutive run.

    Each block of 64 values is packed into a bitmap before the shuffle, which also deduplicates
    them. Only values at the edge of a block or next to a gap are emitted.
    """
    bitmaps = counter_values.groupBy("producer", F.expr("number & ~63L AS word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(number & 63 AS INT))) AS bits")
    )
    boundary_masks = bitmaps.selectExpr(
        "*",
        "bits & ~shiftleft(bits, 1) AS firsts",
        "bits & ~shiftrightunsigned(bits, 1) AS lasts",
    ).selectExpr("*", "explode(sequence(0, 63)) AS bit")
    return boundary_masks.where("getbit(firsts | lasts, bit) = 1").selectExpr(
        "producer", "word + bit AS number", "getbit(firsts, bit) = 1 AS opens"
    )


def find_counter_gaps(df: DataFrame, producer_col: str, counter_col: str) -> DataFrame:
    """Return the ranges of missing counter values between each producer's observed values."""
    boundaries = materialized(
        _find_run_boundaries(
            df.select(producer_col, counter_col).dropna().toDF("producer", "number")
        ),
        "stretches",
    )
    with_neighbours = KeyedOrder.balanced_for(
        boundaries, ["producer"], "number"
    ).neighbours(boundaries)
    return with_neighbours.where("opens AND previous.number + 1 < number").selectExpr(
        f"producer AS {quoted(producer_col)}",
        "previous.number + 1 AS first_missing",
        "number - 1 AS last_missing",
    )
