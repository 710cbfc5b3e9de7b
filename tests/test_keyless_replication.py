"""Test keyless replication: state reads and writes per micro-batch, and the resulting replica rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from clickwake.sources.files import stream_files
from clickwake.streaming.progress import await_all
from clickwake.streaming.replication import replicate_keyless
from clickwake.tables import ParquetTable
from tests.support import to_multiset, create_df, write_stream_file

ROW_COLUMNS = "id BIGINT, name STRING"
CHANGE_COLUMNS = f"op STRING, seq BIGINT, {ROW_COLUMNS}"
SNAPSHOT_ROWS = [
    (1, "a"),
    (1, "b"),
    (1, None),
    (2, None),
    (2, None),
    (3, ""),
    (None, "no key"),
]


@pytest.fixture
def copy(workspace):
    return workspace.result_table(ROW_COLUMNS, ["id"])


@pytest.fixture
def follow(spark, tmp_path, workspace, copy):
    """Return a function that replicates the given changes as one micro-batch and returns the replica's rows."""

    def replicate_batch(*changes):
        write_stream_file(tmp_path / "log", changes, CHANGE_COLUMNS)
        changelog_df = stream_files(spark, str(tmp_path / "log"), CHANGE_COLUMNS)
        snapshot_df = create_df(spark, SNAPSHOT_ROWS, ROW_COLUMNS)
        await_all(
            replicate_keyless(
                changelog_df,
                copy,
                workspace.quarantine(),
                workspace.progress(),
                lambda: snapshot_df,
            )
        )
        return to_multiset(copy.read())

    return replicate_batch


def test_batch_looks_up_state_once_and_writes_only_changed_rows(follow, monkeypatch):
    queried_tables = []
    original_lookup = ParquetTable.lookup

    def spy_lookup(table, keys):
        queried_tables.append(table)
        return original_lookup(table, keys)

    monkeypatch.setattr(ParquetTable, "lookup", spy_lookup)
    assert follow(("-D", 1, 1, "b")) == Counter([(1, "a"), (2, None), (3, "")])
    journals = [table.journal for table in queried_tables if table.name == "tallies"]
    assert len(journals) == 1
    written_df = journals[0].read(journals[0].parts()[-1:])
    assert to_multiset(written_df.select("id", "name", "_balance")) == Counter(
        [(1, "b", 0)]
    )


def test_state_tracks_nulls_duplicates_and_early_retractions_across_batches(
    follow, workspace, as_if_large
):
    first_batch = [
        ("-D", 1, 2, None),
        ("-D", 1, 2, None),
        ("-D", 2, 3, None),
        ("-D", 9, 4, "x"),
        ("+I", 3, None, "y"),
    ]
    assert follow(*first_batch) == Counter([(1, "b"), (2, None), (3, "")])
    assert follow() == Counter([(1, "b"), (2, None), (3, "")])
    second_batch = [
        ("-D", 2, 3, None),
        ("-D", 4, 2, None),
        ("+I", 5, 4, "x"),
        ("+U", 6, 1, None),
        ("+I", 6, 1, "z"),
    ]
    assert follow(*second_batch) == Counter([(1, None), (3, "")])
    assert to_multiset(workspace.quarantine().read().select("name")) == Counter(
        [("no key",), ("y",)]
    )


def test_batch_is_applied_exactly_once_after_failed_replica_write(
    follow, copy, monkeypatch
):
    def failing_merge(actions, batch):
        raise OSError("a failure that the test makes up")

    follow()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(copy, "merge", failing_merge)
        follow(("-D", 1, 2, None), ("-D", 2, 3, ""))
    assert follow() == Counter([(1, "b"), (2, None)])
