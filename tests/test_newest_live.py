"""Test materializing the latest live row per key: one shuffle without skew, and identical results for hot keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwake.operators import changelog
from clickwake.plans.skew import has_hot_key
from tests.support import to_multiset, create_df, get_executed_plan

CHANGE_COLUMNS = "op STRING, seq BIGINT, id BIGINT, name STRING"
# Maps each id to its (op, seq, name) changes and the expected name (an empty list if no live row remains).
HISTORIES = {
    None: ([("+I", 1, "a"), ("+I", 2, None)], [None]),
    1: ([("+I", 1, "a"), ("+I", 2, "b"), ("+I", 2, "b"), ("-D", 3, "b")], ["a"]),
    2: ([("+I", 1, None), ("+I", 2, None), ("-D", 3, None), ("-D", 3, None)], [None]),
    3: ([("+I", 1, ""), ("-D", 2, None)], [""]),
    4: ([("+I", 1, "z"), ("+U", 1, "a")], ["a"]),
    5: ([("+U", 1, "a"), ("+I", 2, "a"), ("+I", 2, "b")], ["b"]),
    6: ([("+I", 1, "a"), ("+U", 1, "a"), ("-U", 1, "a"), ("+I", 1, "b")], ["a"]),
    7: ([("-D", 1, "a"), ("+I", 2, "a")], []),
    8: ([("+I", None, "a"), ("+I", None, "a"), ("-D", 1, "a")], []),
}


def create_inserts_df(spark, ids):
    return create_df(
        spark, [("+I", seq, key, "a") for seq, key in enumerate(ids)], CHANGE_COLUMNS
    )


@pytest.mark.parametrize("hot", [None, "true", "id % 2 <=> 0"])
def test_nulls_duplicates_and_ties_resolve_identically_regardless_of_hot_keys(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(changelog, "has_hot_key", lambda *_: hot and F.expr(hot))
    changes = [
        (op, seq, key, name)
        for key, (history, _) in HISTORIES.items()
        for op, seq, name in history
    ]
    expected = Counter(
        (key, name) for key, (_, names) in HISTORIES.items() for name in names
    )
    assert (
        to_multiset(
            changelog.materialize_latest_live(
                create_df(spark, changes, CHANGE_COLUMNS), ["id"]
            )
        )
        == expected
    )


def test_empty_changelog_returns_empty_table(spark):
    assert changelog.materialize_latest_live(
        create_df(spark, [], CHANGE_COLUMNS), ["id"]
    ).isEmpty()


def test_unskewed_keys_are_shuffled_and_sorted_once(spark):
    plan = get_executed_plan(
        changelog.materialize_latest_live(
            create_inserts_df(spark, [*range(1000)] * 3), ["id"]
        )
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "HashAggregate" not in plan


@pytest.mark.parametrize("hot_id", [-1, None])
def test_hot_key_is_not_shuffled_to_single_task(spark, monkeypatch, hot_id):
    changes_df = create_inserts_df(
        spark, [key if key % 5 else hot_id for key in range(10_000)]
    )
    assert to_multiset(
        changes_df.where(has_hot_key(changes_df, ["id"])).select("id")
    ) == {(hot_id,): 2000}

    shuffled_keys = []
    original_distinct_by_key = changelog._distinct_by_key

    def spy_distinct_by_key(df, key):
        shuffled_keys.extend(to_multiset(df.select("id")))
        return original_distinct_by_key(df, key)

    monkeypatch.setattr(changelog, "_distinct_by_key", spy_distinct_by_key)
    assert (
        to_multiset(changelog.materialize_latest_live(changes_df, ["id"]))[hot_id, "a"]
        == 1
    )
    assert len(shuffled_keys) == 8000 and (hot_id,) not in shuffled_keys
