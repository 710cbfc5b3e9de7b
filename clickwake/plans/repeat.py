"""Expand rows with a count column into repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.names import quoted
from clickwake.session import get_shuffle_partitions

MAX_RUN_LENGTH = 4096


def repeat_rows(
    df: DataFrame, count_col: str, max_run_length: int = MAX_RUN_LENGTH
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, dropping rows with a count below 1.

    Rows with more than `max_run_length` copies are first split into runs and repartitioned, so no
    single task expands a high-count row. All other rows are expanded without a shuffle.
    """
    quoted_count = quoted(count_col)
    low_count_rows = df.where(f"{quoted_count} BETWEEN 1 AND {max_run_length}")
    runs = (
        df.where(f"{quoted_count} > {max_run_length}")
        .selectExpr(
            "*", f"explode(sequence(0L, {quoted_count} - 1, {max_run_length})) AS _done"
        )
        .withColumn(
            count_col, F.expr(f"least({quoted_count} - _done, {max_run_length})")
        )
        .drop("_done")
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    return (
        low_count_rows.unionByName(runs)
        .selectExpr("*", f"explode(sequence(1, {quoted_count})) AS _copy")
        .drop(count_col, "_copy")
    )
