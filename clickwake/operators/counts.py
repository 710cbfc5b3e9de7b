"""Per-user click counts as totals, changelogs and rankings.

Inputs have the columns `user_name` and `url`. A user's `url_count` is the number of their rows
with a non-null URL. Null user names form a single group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.changes import (
    is_addition,
    is_valid_op,
    change_sign,
    explode_row_changes,
)
from clickwake.functions.hashing import fingerprint
from clickwake.plans.ordered import KeyedOrder


def count_urls(clicks: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Compute `url_count` per user from a batch or streaming DataFrame."""
    return clicks.groupBy(*extra_group_cols, "user_name").agg(
        F.count("url").alias("url_count")
    )


def drop_url_text(df: DataFrame) -> DataFrame:
    """Replace non-null URLs with an empty string, since counting doesn't need the text shuffled or stored."""
    return df.withColumn("url", F.expr("nvl2(url, '', NULL)"))


def prepare_count_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a valid op and project the columns needed for counting.

    Duplicate changes have the same `seq` and `content` hash.
    """
    content_hash = fingerprint(changes.columns).alias("content")
    return drop_url_text(
        changes.where(is_valid_op()).select(
            "seq", content_hash, "op", "user_name", "url"
        )
    )


def net_counts(changes: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute each user's net `row_count` and `url_count` (additions minus retractions) from a changelog."""
    signed_changes = changes.select(
        *extra_group_cols, "user_name", "url", change_sign().alias("sign")
    )
    return signed_changes.groupBy(*extra_group_cols, "user_name").agg(
        F.expr("sum(sign) AS row_count"),
        F.expr("sum(IF(url IS NULL, 0, sign)) AS url_count"),
    )


def _deltas_to_changelog(deltas: DataFrame, order: KeyedOrder) -> DataFrame:
    """Build the count changelog from `row_count` and `url_count` deltas.

    A delta with a null ordering column seeds the running totals and emits no change itself.
    """
    totals = order.running_sums(
        deltas, rows_now="row_count", urls_now="url_count"
    ).dropna(subset=[order.order])
    counts = totals.selectExpr(
        "seq",
        "user_name",
        "IF(rows_now - row_count > 0, urls_now - url_count, NULL) AS old",
        "IF(rows_now > 0, urls_now, NULL) AS new",
    )
    changes = counts.select("seq", "user_name", explode_row_changes("old", "new"))
    return changes.selectExpr("op", "seq", "user_name", "image AS url_count")


def running_counts(
    clicks: DataFrame, initial_counts: DataFrame | None = None
) -> DataFrame:
    """Return the changelog of each user's running count, ordering clicks by `seq` with nulls last.

    A user's first click inserts a count, and each later click with a URL updates it.
    `initial_counts` holds the counts of previously processed clicks.
    """
    sort_key_expr = f"coalesce(seq, {2**63 - 1}L) AS place"
    deltas = clicks.selectExpr(
        "user_name",
        "seq",
        sort_key_expr,
        "1L AS row_count",
        "IF(url IS NULL, 0L, 1L) AS url_count",
    )
    order = KeyedOrder.balanced_for(deltas, ["user_name"], "place")
    if initial_counts is not None:
        initial_deltas = initial_counts.selectExpr(
            "user_name", "1L AS row_count", "url_count"
        )
        deltas = deltas.unionByName(initial_deltas, allowMissingColumns=True)
    return _deltas_to_changelog(deltas, order)


def to_count_changelog(changes: DataFrame) -> DataFrame:
    """Convert a table's changelog into a changelog of per-user counts.

    Changes with the same `seq` are applied atomically, and duplicates are dropped. Removing a
    user's last row emits a delete for that user.
    """
    valid_changes = prepare_count_changes(changes)
    return _deltas_to_changelog(
        net_counts(valid_changes.distinct(), "seq"),
        KeyedOrder.balanced_for(valid_changes, ["user_name"], "seq"),
    )


def replay_counts(changes: DataFrame) -> DataFrame:
    """Return each user's final `url_count`, retraction count, and first and last `seq`.

    The input is the changelog of a running count, in any row order.
    """
    return changes.groupBy("user_name").agg(
        F.max_by("url_count", F.when(is_addition(), F.col("seq"))).alias("url_count"),
        F.expr("count_if(op = '-U') AS retractions"),
        F.expr("min(IF(op = '+I', seq, NULL)) AS first_seq"),
        F.expr("max(seq) AS last_seq"),
    )


def get_top_counts(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` highest counts, breaking ties by user name with nulls last."""
    return counts.orderBy(F.desc("url_count"), F.asc_nulls_last("user_name")).limit(
        top_n
    )


def rank_top_counts(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` highest counts with their 1-based rank in `place`."""
    sorted_entries_sql = "sort_array(collect_list(struct(-url_count, user_name IS NULL, user_name, url_count)))"
    ranked = get_top_counts(counts, top_n).selectExpr(
        f"posexplode({sorted_entries_sql}) AS (index, entry)"
    )
    return ranked.selectExpr("index + 1 AS place", "entry.user_name", "entry.url_count")


def compute_histogram_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Compute the change in `user_count` for each `url_count` from `old_counts` to `new_counts`."""
    deltas = new_counts.selectExpr("url_count", "1L AS users").union(
        old_counts.selectExpr("url_count", "-1L AS users")
    )
    return (
        deltas.groupBy("url_count")
        .agg(F.sum("users").alias("user_count"))
        .where("user_count <> 0")
    )
