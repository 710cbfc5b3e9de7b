"""Segment users with k-means on the distribution of their clicks across the top pages.

MLlib's k-means initializes from a random sample that depends on partitioning. This implementation
initializes by splitting users on the top page's share and uses integer sums, so results are
deterministic on any cluster. Each iteration is one aggregation that returns a row per segment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickwake.functions.urls import strip_query_string
from clickwake.plans.ordered import with_global_rank
from clickwake.plans.reuse import materialized

# Fixed-point scale for summing shares. Supports tens of billions of users without overflow.
SHARE_SCALE = 10**8
# Squared distances below this threshold are treated as floating-point error.
PROFILE_EPSILON = 1e-14


def build_page_profiles(clicks: DataFrame, num_pages: int) -> DataFrame:
    """Compute each user's `url_count` and `profile`, their share of clicks on each top page, busiest first."""
    page_views = clicks.dropna(subset=["user_name", "url"]).select(
        "user_name", strip_query_string("url").alias("page")
    )
    top_pages = [
        row.page
        for row in page_views.groupBy("page")
        .count()
        .orderBy(F.desc("count"), "page")
        .take(num_pages)
    ]
    ranked_views = page_views.withColumn(
        "place", F.array_position(F.lit(top_pages).cast("array<string>"), F.col("page"))
    )
    shares_sql = ", ".join(
        f"count_if(place = {dim + 1}) / count(*)" for dim in range(num_pages)
    )
    return ranked_views.groupBy("user_name").agg(
        F.expr("count(*) AS url_count"), F.expr(f"array({shares_sql}) AS profile")
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the nearest centroid's `segment` and `score` (squared distance minus the profile's squared norm)."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        dot_product_sql = " + ".join(
            f"profile[{dim}] * {share}D" for dim, share in enumerate(centroid)
        )
        candidates.append(
            f"struct({centroid @ centroid}D - 2 * ({dot_product_sql}) AS score, {segment} AS segment)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _profile_sum_exprs(num_pages: int) -> list[Column]:
    share_sums_sql = ", ".join(
        f"sum(floor(profile[{dim}] * {SHARE_SCALE} + 0.5D))" for dim in range(num_pages)
    )
    return [F.expr("count(*) AS users"), F.expr(f"array({share_sums_sql}) AS shares")]


def _compute_centroid(cluster: Row) -> np.ndarray:
    return np.array(cluster.shares) / cluster.users / SHARE_SCALE


def _init_centroids(
    profiles: DataFrame, num_pages: int, num_segments: int
) -> np.ndarray:
    """Return the mean profiles of equal-sized groups of users, ordered by top-page share and then name.

    Iterations never increase within-cluster variance, so the final segments are at least as
    compact as these groups.
    """
    group_size, remainder = divmod(profiles.count(), num_segments)
    group_id_expr = f"greatest(rank DIV {group_size + 1}, (rank - {remainder}) DIV {max(group_size, 1)}) AS start"
    groups = (
        with_global_rank(profiles, F.col("profile")[0], "user_name")
        .groupBy(F.expr(group_id_expr))
        .agg(*_profile_sum_exprs(num_pages))
    )
    return np.resize(
        [_compute_centroid(group) for group in sorted(groups.collect())],
        (num_segments, num_pages),
    )


def _fit_kmeans(
    profiles: DataFrame, centroids: np.ndarray, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Return centroids for which all but a `tolerance` fraction of users are nearest their own cluster's mean."""
    num_segments, num_pages = centroids.shape
    sum_exprs = _profile_sum_exprs(num_pages)
    prev_centroids = None
    for _ in range(max_iterations):
        assignments = profiles.withColumn("nearest", _nearest_centroid(centroids))
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids)["segment"]
            != F.col("nearest.segment")
        )
        clusters = (
            assignments.groupBy("nearest.segment")
            .agg(*sum_exprs, F.count_if(is_reassigned).alias("moved"))
            .collect()
        )
        if sum(cluster.moved for cluster in clusters) <= tolerance * sum(
            cluster.users for cluster in clusters
        ):
            return centroids if prev_centroids is None else prev_centroids

        prev_centroids = centroids
        centroids = centroids.copy()
        for cluster in clusters:
            centroids[cluster.segment] = _compute_centroid(cluster)
        if empty_segments := set(range(num_segments)) - {
            cluster.segment for cluster in clusters
        }:
            squared_distance_sql = "aggregate(profile, nearest.score, (total, share) -> total + share * share)"
            max_squared_distance, farthest_profile = assignments.selectExpr(
                f"max(struct({squared_distance_sql}, profile))"
            ).first()[0]
            if max_squared_distance > PROFILE_EPSILON:
                prev_centroids, centroids[min(empty_segments)] = None, farthest_profile
    raise RuntimeError(f"the segments did not settle in {max_iterations} passes")


def segment_users(
    clicks: DataFrame,
    num_segments: int = 4,
    num_pages: int = 10,
    tolerance: float = 0.02,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each non-null user with their `url_count` and 0-based `segment`."""
    profiles = materialized(build_page_profiles(clicks, num_pages), "profiles")
    centroids = _fit_kmeans(
        profiles,
        _init_centroids(profiles, num_pages, num_segments),
        tolerance,
        max_iterations,
    )
    return profiles.select(
        "user_name",
        "url_count",
        _nearest_centroid(centroids)["segment"].alias("segment"),
    )
