"""Replica repair shuffles each side once to compute the diff and compares edge-case rows exactly."""

from __future__ import annotations

from collections import Counter

import pytest

from clickwake.jobs.maintenance import RepairVerificationError, repair, run_repair
from clickwake.tables import ParquetTable
from tests.support import to_multiset, create_df, write_stream_file

ROW = "name STRING, shop INT, id BIGINT"
KEY = ["shop", "id"]


@pytest.fixture
def copy(workspace):
    return workspace.table("copy", ROW, KEY)


@pytest.fixture
def repairs(spark, tmp_path, workspace, copy):
    """Return a function that populates the replica and the source, runs the repair job, and returns its changes."""

    def run_job(replica_rows, source_rows):
        copy.merge(create_df(spark, replica_rows, ROW))
        write_stream_file(tmp_path / "source", source_rows, ROW)
        table_configs = {
            "source": {"files": str(tmp_path / "source")},
            "target": workspace.table_settings("copy"),
        }
        return to_multiset(
            run_repair(
                spark,
                {
                    "columns": ROW,
                    "key": KEY,
                    **table_configs,
                    **workspace.job_settings(),
                },
            )
        )

    return run_job


def test_diff_shuffles_replica_and_source_once_each(repairs, written_plans):
    repairs([("a", 1, 1), ("b", 1, 2)], [("a", 1, 1), ("c", 1, 3)])
    (diff_plan,) = (plan for plan in written_plans if "FullOuter" in plan)
    assert diff_plan.count("Exchange") == 2
    assert "partial_max" in diff_plan


def test_repair_handles_null_keys_duplicate_keys_and_null_strings(repairs, copy):
    replica_rows = [
        (None, None, None),
        ("x", 1, None),
        (None, 0, 0),
        (None, 1, 1),
        ("a", 1, 2),
        ("b", 1, 3),
    ]
    source_rows = [
        ("x", 1, None),
        (None, 0, 0),
        ("", 1, 1),
        ("A", 1, 2),
        ("a", 1, 3),
        ("b", 1, 3),
        (None, 2, 3),
    ]
    assert repairs(replica_rows, source_rows) == Counter(
        [
            ("-D", None, None, None),
            ("-D", "x", 1, None),
            ("-U", None, 1, 1),
            ("+U", "", 1, 1),
            ("-U", "a", 1, 2),
            ("+U", "A", 1, 2),
            ("+I", None, 2, 3),
        ]
    )
    assert to_multiset(copy.read()) == Counter(
        [(None, 0, 0), ("", 1, 1), ("A", 1, 2), ("b", 1, 3), (None, 2, 3)]
    )


def test_repair_handles_empty_source_or_replica(repairs):
    assert repairs([("a", 1, 1)], []) == Counter([("-D", "a", 1, 1)])
    assert repairs([], [("b", 1, 2)]) == Counter([("+I", "b", 1, 2)])


def test_repair_uses_null_safe_key_matching_for_unvalidated_source(spark, copy):
    copy.merge(create_df(spark, [(None, None, None), ("a", 1, None)], ROW))
    source_df = create_df(spark, [(None, None, None), ("b", 1, None), ("a", 1, 0)], ROW)
    assert to_multiset(repair(copy, source_df)) == Counter(
        [("-U", "a", 1, None), ("+U", "b", 1, None), ("+I", "a", 1, 0)]
    )


def test_repair_fails_verification_when_changes_are_not_applied(repairs, monkeypatch):
    monkeypatch.setattr(ParquetTable, "merge", lambda *_: None)
    with pytest.raises(RepairVerificationError):
        repairs([], [("a", 1, 1)])
