"""Test approximate aggregations and models against exact brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clickwake.operators.heavy_users import SUMMARY_SCHEMA
from clickwake.operators.monitoring import users_per_url
from clickwake.operators.prediction import predict_last_clicks
from clickwake.operators.segments import segment_users
from clickwake.queries import click_counts, click_insights, table_log
from clickwake.queries.shop import ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.sources.files import stream_files
from clickwake.streaming.counting import keep_heavy_users
from clickwake.streaming.progress import await_all
from tests.support import to_multiset, create_df, write_stream_file, run_sql

CLICK_COLUMNS = "user_name STRING, url STRING"
NON_NULL_CLICKS_SQL = """
SELECT username, url FROM click_events WHERE username IS NOT NULL AND url IS NOT NULL ORDER BY arrival_no
"""


def load_pages_by_user(data_dir) -> dict[str, list[str]]:
    pages_by_user = defaultdict(list)
    for click in run_sql(data_dir, NON_NULL_CLICKS_SQL).to_pylist():
        pages_by_user[click["username"]].append(click["url"].partition("?")[0])
    return pages_by_user


def sort_by_frequency(counts: Counter) -> list:
    return sorted(counts, key=lambda item: (-counts[item], item))


def assert_heavy_users(result_df, true_counts: Counter, share: float) -> None:
    estimates = dict(to_multiset(result_df).elements())
    threshold = share * true_counts.total()
    assert len(estimates) == result_df.count()
    assert {user for user, count in true_counts.items() if count > threshold} <= set(
        estimates
    )
    assert all(true_counts[user] >= threshold / 2 for user in estimates)
    assert all(
        abs(estimate - true_counts[user]) <= threshold / 2
        for user, estimate in estimates.items()
    )


def test_heavy_user_estimates_are_within_error_bounds(spark, data_dir):
    true_counts = Counter(
        {user: len(pages) for user, pages in load_pages_by_user(data_dir).items()}
    )
    assert_heavy_users(
        click_counts.live_heavy_users(spark, data_dir), true_counts, 0.001
    )


def test_heavy_user_error_bounds_hold_across_restarts_with_high_cardinality(
    spark, tmp_path
):
    workspace = Workspace(spark)
    rng = random.Random(3)
    true_counts = Counter()
    target = workspace.result_table(
        "place INT, user_name STRING, approx_count BIGINT", ["place"]
    )
    early_users = [f"early {i}" for i in range(20)] * 10
    later_users = [f"passer-by {i}" for i in range(30_000)] + [
        f"fan {n}" for n in range(30) for _ in range(25 * n)
    ]
    for users in (
        early_users,
        rng.sample(later_users, len(later_users)),
        later_users[::-1],
    ):
        write_stream_file(
            tmp_path, [(user, "./start") for user in users], CLICK_COLUMNS
        )
        true_counts.update(users)
        await_all(
            keep_heavy_users(
                stream_files(spark, str(tmp_path), CLICK_COLUMNS),
                target,
                workspace.progress(),
                share=0.01,
            )
        )
        assert_heavy_users(target.read().drop("place"), true_counts, 0.01)
        [state] = (
            workspace.progress()
            .state_table("summary", SUMMARY_SCHEMA, ["size"])
            .read()
            .collect()
        )
        assert len(state.counters) <= 200


def test_approx_distinct_users_per_url_are_within_tolerance(spark, data_dir):
    exact_sql = "SELECT url, count(*), count(DISTINCT username) FROM click_events WHERE url IS NOT NULL GROUP BY url"
    actual = sorted(to_multiset(click_insights.url_audiences(spark, data_dir)))
    expected = sorted(to_multiset(run_sql(data_dir, exact_sql)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(estimate[2] - exact[2]) <= max(2, 0.05 * exact[2])
        for estimate, exact in zip(actual, expected)
    )


def test_high_cardinality_user_estimates_are_independent_of_duplicates_and_partitioning(
    spark,
):
    clicks_df = spark.range(1, 2**18, 1, 1).selectExpr(
        "string(id) AS user_name", "string(floor(log2(id))) AS url"
    )
    estimates = to_multiset(users_per_url(clicks_df))
    assert all(
        abs(estimate - user_count) <= 0.05 * user_count
        for _, user_count, estimate in estimates
    )
    with_duplicates_df = users_per_url(clicks_df.union(clicks_df).repartition(7))
    assert to_multiset(with_duplicates_df) == Counter(
        (url, 2 * user_count, estimate) for url, user_count, estimate in estimates
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT CAST(committed_at AS DATE) AS day,
                      list_sort(list(epoch_us(captured_at) - epoch_us(committed_at))) AS lags
               FROM (SELECT DISTINCT * FROM click_binlog WHERE captured_at IS NOT NULL) GROUP BY day"""
    lags_by_day = {
        row["day"]: row["lags"] for row in run_sql(data_dir, exact_sql).to_pylist()
    }
    daily_stats = table_log.daily_capture_lag(spark, data_dir).collect()
    assert sorted(stats[:2] for stats in daily_stats) == sorted(
        (day, len(lags)) for day, lags in lags_by_day.items()
    )
    for stats in daily_stats:
        lags, tolerance = lags_by_day[stats.commit_day], 0.005 * stats.event_count + 1
        for quantile, lag in (
            (0.5, stats.p50_us),
            (0.95, stats.p95_us),
            (0.99, stats.p99_us),
        ):
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, lag) + tolerance
            )


def test_predictions_match_most_frequent_training_transition(spark, data_dir):
    pages_by_user = load_pages_by_user(data_dir)
    transition_counts = defaultdict(Counter)
    page_counts = Counter()
    for pages in pages_by_user.values():
        training_pages = pages[:-1] or pages
        page_counts.update(training_pages)
        for page, next_page in pairwise(training_pages):
            transition_counts[page][next_page] += 1
    expected = Counter(
        (
            user,
            *pages[-2:],
            sort_by_frequency(transition_counts[pages[-2]] or page_counts)[0],
        )
        for user, pages in pages_by_user.items()
        if len(pages) > 1
    )
    assert to_multiset(click_insights.next_pages(spark, data_dir)) == expected


def test_held_out_clicks_do_not_leak_into_training(spark):
    clicks = [
        (user, url)
        for user in "abc"
        for url in ("./start", "./start?again", "./basket", "./only-last")
    ]
    clicks_df = create_df(
        spark,
        [(*click, seq) for seq, click in enumerate(clicks)],
        f"{CLICK_COLUMNS}, seq BIGINT",
    )
    assert to_multiset(predict_last_clicks(clicks_df)) == Counter(
        (user, "./basket", "./only-last", "./start") for user in "abc"
    )


def compute_inertia(profiles: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((profiles[labels == label] - profiles[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_segments_converge_with_inertia_at_most_quartile_baseline(spark, data_dir):
    pages_by_user = load_pages_by_user(data_dir)
    top_pages = sort_by_frequency(
        Counter(page for pages in pages_by_user.values() for page in pages)
    )[:10]
    users = sorted(click_insights.user_segments(spark, data_dir).collect())
    assert [user[:2] for user in users] == sorted(
        (name, len(pages)) for name, pages in pages_by_user.items()
    )

    profiles = np.array(
        [
            [
                pages_by_user[user.user_name].count(page) / user.url_count
                for page in top_pages
            ]
            for user in users
        ]
    )
    segments = np.array([user.segment for user in users])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(0) for segment in range(4)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    ranks = profiles[:, 0].argsort(kind="stable").argsort()
    assert compute_inertia(profiles, segments) <= compute_inertia(
        profiles, 4 * ranks // len(users)
    )


def test_segments_match_quartiles_when_top_page_shares_tie(spark):
    clicks = []
    for group in range(4):
        typical_pages, outlier_pages = ["top"] * 6 + ["mid"] * 5 + [f"p{group}"], [
            "top"
        ] * 6 + [f"x{group}"] * 6
        clicks += [
            (f"{group}-{user:03d}", page)
            for user in range(500)
            for page in typical_pages
        ]
        clicks += [(f"{group}-zz", page) for page in outlier_pages]
    segments_df = segment_users(create_df(spark, clicks, CLICK_COLUMNS)).selectExpr(
        "left(user_name, 1)", "segment"
    )
    assert to_multiset(segments_df) == {(str(group), group): 501 for group in range(4)}


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir):
    clicks_df = ShopDataset(spark, awkward_dir).clicks()
    assert to_multiset(segment_users(clicks_df.coalesce(1))) == to_multiset(
        segment_users(clicks_df.repartition(5))
    )


@pytest.mark.parametrize("distinct_profiles", [0, 1, 3, 4, 5])
def test_segment_count_matches_distinct_profiles_up_to_four(spark, distinct_profiles):
    pages = range(distinct_profiles)
    clicks = [
        (f"{page}-{user}", f"./{page}")
        for page in pages
        for user in range(1 if page else 200)
    ]
    segments = to_multiset(
        segment_users(create_df(spark, clicks, CLICK_COLUMNS)).select("segment")
    )
    assert len(segments) == min(distinct_profiles, 4)
