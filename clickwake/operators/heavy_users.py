"""Find heavy-hitter users with a summary whose size is independent of the number of users.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries",
PODS 2012). It keeps `size` counters. On overflow, every counter is decremented by the largest count
that doesn't fit, which subtracts that count from at least `size + 1` users. The sum of these
decrements, `slack`, therefore stays below `1 / size` of all clicks, regardless of order or batching.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "size INT, clicks BIGINT, slack BIGINT, counters ARRAY<STRUCT<count: BIGINT, user_name: STRING>>"


def summary_size(min_share: float) -> int:
    """Return the number of counters needed to keep the error below `min_share / 2` of all clicks."""
    return math.ceil(2 / min_share)


def add_to_summary(
    summary: DataFrame, clicks: DataFrame, num_counters: int
) -> DataFrame:
    """Merge `clicks` into `summary`, which may be empty, and return the new single-row summary."""
    increments = clicks.dropna(subset=["user_name", "url"]).selectExpr(
        "1L AS count", "user_name"
    )
    counts = (
        increments.union(summary.select(F.inline("counters")))
        .groupBy("user_name")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = counts.orderBy(F.desc("count")).limit(num_counters + 1)
    return (
        top_counts.selectExpr(
            "sort_array(collect_list(struct(count, user_name)), false) AS top"
        )
        .withColumns(
            {
                "cut": F.expr(f"coalesce(get(top, {num_counters}).count, 0)"),
                "added": increments.select(F.count("*")).scalar(),
                "earlier": summary.select(F.struct("clicks", "slack")).scalar(),
            }
        )
        .selectExpr(
            f"{num_counters} AS size",
            "coalesce(earlier.clicks, 0) + added AS clicks",
            "coalesce(earlier.slack, 0) + cut AS slack",
            "transform(filter(top, c -> c.count > cut), c -> struct(c.count - cut AS count, c.user_name)) AS counters",
        )
    )


def get_heavy_hitter_slots(summary: DataFrame, min_share: float) -> DataFrame:
    """Return one row per counter slot with `place`, `user_name` and `approx_count`.

    Slots without a heavy hitter have a null name and count. The estimate is an upper bound, so
    every user above `min_share` of all clicks is included, and no user below half that share is.
    """
    heavy_hitters = summary.selectExpr(
        "*", f"filter(counters, c -> c.count + slack > {min_share}D * clicks) AS heavy"
    )
    padded_slots_sql = "concat(heavy, array_repeat(NULL, size - array_size(heavy)))"
    return heavy_hitters.selectExpr(
        "slack", f"posexplode({padded_slots_sql}) AS (index, counter)"
    ).selectExpr(
        "index + 1 AS place",
        "counter.user_name",
        "counter.count + slack AS approx_count",
    )
