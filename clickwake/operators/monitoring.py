"""Monitoring metrics for click streams and CDC logs. Sketches bound the state kept per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.clock import epoch_micros, hour_start

# A hot URL has a sketch in every partition, so sketches are merged in two stages with this fan-in.
MERGE_FAN_IN = 1000


def change_rates(events: DataFrame) -> DataFrame:
    """Count inserts, updates, deletes and invalid events per hour from deduplicated, validated events."""
    return events.groupBy(hour_start("committed_at").alias("hour_start")).agg(
        F.expr("count_if(_reason IS NULL AND op IN ('c', 'r')) AS inserts"),
        F.expr("count_if(_reason IS NULL AND op = 'u') AS updates"),
        F.expr("count_if(_reason IS NULL AND op = 'd') AS deletes"),
        F.expr("count(_reason) AS invalid"),
    )


def capture_lag(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute daily percentiles of commit-to-capture lag in microseconds, ignoring duplicate events.

    Each percentile is an observed lag whose rank error is at most the day's event count divided
    by `accuracy`.
    """
    lags = events.where("captured_at IS NOT NULL").select(
        "seq",
        F.expr("CAST(committed_at AS DATE) AS commit_day"),
        (epoch_micros("captured_at") - epoch_micros("committed_at")).alias("lag"),
    )
    daily_stats = (
        lags.distinct()
        .groupBy("commit_day")
        .agg(
            F.count("*").alias("event_count"),
            F.percentile_approx(
                "lag", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("lags"),
        )
    )
    percentile_exprs = (
        f"lags[{index}] AS p{percentile}_us"
        for index, percentile in enumerate(percentiles)
    )
    return daily_stats.selectExpr("commit_day", "event_count", *percentile_exprs)


def users_per_url(clicks: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Compute each URL's exact `click_count` and approximate distinct user count.

    A theta sketch retains the smallest hashes it sees. It is exact and compact for long-tail
    URLs, has about 1% error for the busiest, and is unaffected by input order or duplicates.
    """
    # Hash the names first because the sketch ignores empty strings.
    user_hash = F.expr("IF(user_name IS NULL, NULL, xxhash64(user_name))")
    bucketed_clicks = clicks.where("url IS NOT NULL").withColumn(
        "share", F.expr(f"spark_partition_id() DIV {MERGE_FAN_IN}")
    )
    partial_aggs = bucketed_clicks.groupBy("url", "share").agg(
        F.count("*").alias("clicks"),
        F.theta_sketch_agg(user_hash, log2_entries).alias("sketch"),
    )
    approx_users = F.theta_sketch_estimate(F.theta_union_agg("sketch", log2_entries))
    return partial_aggs.groupBy("url").agg(
        F.sum("clicks").alias("click_count"), approx_users.alias("approx_users")
    )
