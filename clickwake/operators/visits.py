"""Sessionize each user's clicks into visits, separated by a configurable inactivity gap.

Clicks are first pre-aggregated into time buckets as wide as the gap, since clicks in one bucket
always belong to the same visit. Only the resulting spans are sorted. A user has at most one span
per bucket, which bounds the skew caused by very active users.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwake.functions.clock import epoch_micros

# Spark pushes Parquet filters down for DATE but not for TIMESTAMP_NTZ, so `last_day` enables data skipping.
VISIT_SCHEMA = (
    "user_name STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, click_count BIGINT, url_count BIGINT, "
    "last_day DATE"
)
VISIT_KEY = ["user_name", "first_at"]
SESSION_GAP = timedelta(minutes=30)


def build_click_spans(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate clicks into spans (partial visits), ignoring those with a null `user_name` or `emitted_at`."""
    bucket_micros = gap // timedelta(microseconds=1)
    valid_clicks = clicks.dropna(subset=["user_name", "emitted_at"]).withColumn(
        "micros", epoch_micros("emitted_at")
    )
    return (
        valid_clicks.groupBy(
            "user_name", F.expr(f"micros - pmod(micros, {bucket_micros}L) AS slot")
        )
        .agg(
            F.expr("min(emitted_at) AS first_at"),
            F.expr("max(emitted_at) AS last_at"),
            F.expr("count(*) AS click_count"),
            F.expr("count(url) AS url_count"),
        )
        .drop("slot")
    )


def build_visit_merge_actions(
    stored_visits: DataFrame, spans: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the upserts and deletes that merge new spans into stored visits, for use with `Table.merge`.

    Intervals that overlap or are at most `gap` apart form one visit, which takes the key of its
    earliest interval. A late click can merge two visits or move a visit's start, in which case the
    obsolete keys are deleted. Visits with no new spans produce no actions.
    """
    intervals = stored_visits.selectExpr(*spans.columns, "false AS is_new").union(
        spans.selectExpr("*", "true AS is_new")
    )
    user_window = Window.partitionBy("user_name").orderBy("first_at", "is_new")
    visit_cutoff = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    sessionized = intervals.withColumn(
        "opens", F.coalesce(F.col("first_at") > visit_cutoff, F.lit(True))
    ).withColumn("visit", F.count_if("opens").over(user_window))
    visit_window_sql = "OVER (PARTITION BY user_name, visit)"
    visits = sessionized.selectExpr(
        "user_name",
        "first_at",
        f"max(last_at) {visit_window_sql} AS last_at",
        f"sum(click_count) {visit_window_sql} AS click_count",
        f"sum(url_count) {visit_window_sql} AS url_count",
        "NOT opens AS _deleted",
        f"max(is_new) {visit_window_sql} AND (opens OR NOT is_new) AS is_action",
    )
    return visits.where("is_action").selectExpr(
        "* EXCEPT (is_action)", "CAST(last_at AS DATE) AS last_day"
    )
