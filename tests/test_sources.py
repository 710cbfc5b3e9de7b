"""Tests for the replay and file sources, the click generator, and shared storage directories."""

from __future__ import annotations

import threading
from collections import Counter
from types import SimpleNamespace

import pytest

from clickwake.queries.workspace import Workspace
from clickwake.sources.files import stream_files
from clickwake.sources.generator import (
    URLS,
    USERS,
    generate_click_stream,
    generate_clicks,
)
from clickwake.sources.replay import replay_parquet
from clickwake.storage import Folder, new_scratch_path
from clickwake.streaming.ingest import append_stream
from tests.support import to_multiset, write_stream_file

COLUMNS = "id BIGINT, name STRING"


@pytest.mark.parametrize("readers", [1, 5])
def test_replay_resumes_from_checkpoint_after_stop(spark, tmp_path, readers):
    rows_by_file = [
        [(i, None if i % 7 else "é") for i in range(row_count)]
        for row_count in (350, 0, 1, 120)
    ]
    for rows in rows_by_file:
        write_stream_file(tmp_path, rows, COLUMNS)
    (tmp_path / "_SUCCESS").touch()
    workspace = Workspace(spark)
    expected = Counter(row for rows in rows_by_file for row in rows)
    target = workspace.result_table(COLUMNS)

    def start_query():
        batch_bytes = Folder(spark, str(tmp_path)).size() // 6
        stream_df = replay_parquet(
            spark,
            str(tmp_path),
            COLUMNS,
            workspace.path("cursor"),
            batch_bytes,
            readers,
        )
        return append_stream(stream_df, target, workspace.progress(every="0 seconds"))

    query = start_query()
    while query.lastProgress is None:
        query.awaitTermination(0.01)
    query.stop()
    assert query.exception() is None
    assert Counter() < to_multiset(target.read()) < expected

    query = start_query()
    query.processAllAvailable()
    query.stop()
    assert to_multiset(target.read()) == expected


def test_replay_recovers_from_mid_batch_cancellation(spark, tmp_path):
    rows = [(i, "a") for i in range(450)]
    write_stream_file(tmp_path, rows, COLUMNS)
    workspace = Workspace(spark)
    partially_read = threading.Event()
    cancelled = threading.Event()
    target = workspace.result_table(COLUMNS)
    progress = workspace.progress(every="0 seconds")
    batch_bytes = Folder(spark, str(tmp_path)).size() // 2 + 1
    stream_df = replay_parquet(
        spark, str(tmp_path), COLUMNS, workspace.path("cursor"), batch_bytes, readers=2
    )

    def read_one_row_and_block(batch_df, _):
        batch_df.take(1)
        partially_read.set()
        cancelled.wait(60)
        raise InterruptedError

    query = progress.for_each_batch(stream_df, read_one_row_and_block)
    assert partially_read.wait(60)
    threading.Timer(0.2, cancelled.set).start()
    query.stop()
    query = append_stream(stream_df, target, progress)
    query.processAllAvailable()
    query.stop()
    assert to_multiset(target.read()) == Counter(rows)


def test_stream_files_accepts_single_file_path(spark, tmp_path):
    write_stream_file(tmp_path, [(1, "wanted")], COLUMNS)
    write_stream_file(tmp_path, [(2, "its neighbour")], COLUMNS)
    stream_df = stream_files(spark, str(tmp_path / "part-000.parquet"), COLUMNS)
    assert to_multiset(Workspace(spark).consume(stream_df)) == Counter([(1, "wanted")])


def test_late_arriving_file_is_read_regardless_of_age(spark, tmp_path):
    workspace = Workspace(spark)
    write_stream_file(tmp_path, [(1, "new")], COLUMNS)
    (tmp_path / "part-000.parquet").touch()
    workspace.consume(stream_files(spark, str(tmp_path), COLUMNS))
    write_stream_file(tmp_path, [(2, "years old")], COLUMNS)
    assert workspace.consume(stream_files(spark, str(tmp_path), COLUMNS)).count() == 2


def test_generated_clicks_are_uniform_and_depend_on_seed(spark):
    clicks = to_multiset(generate_clicks(spark, 10_000, seed=7))
    assert sorted(click_id for _, _, click_id in clicks) == list(range(1, 10_001))
    user_url_counts = Counter(click[:2] for click in clicks)
    assert set(user_url_counts) == {(user, url) for user in USERS for url in URLS}
    assert 400 < min(user_url_counts.values()) <= max(user_url_counts.values()) < 600
    assert clicks != to_multiset(generate_clicks(spark, 10_000, seed=8))


def test_generated_stream_continues_id_sequence_after_restart(spark):
    workspace = Workspace(spark)
    workspace.consume(generate_click_stream(spark, rows_per_batch=30, seed=7))
    streamed_df = workspace.consume(
        generate_click_stream(spark, rows_per_batch=30, seed=7)
    )
    assert to_multiset(streamed_df) == to_multiset(generate_clicks(spark, 60, seed=7))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(make_stub_session("local[2]"), "job").startswith("file:///")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn"), "job")


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("note", "first é")
    with pytest.raises(FileExistsError):
        folder.create("note", "second")
    assert folder.read("note") == "first é"
