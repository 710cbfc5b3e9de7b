"""Tests for behavior common to all table types, and for the journal that backs Parquet tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickwake.plans import matching
from clickwake.tables import (
    Batch,
    Console,
    Journal,
    ParquetFiles,
    ParquetTable,
    TextLog,
    journal,
)
from tests.support import to_multiset, create_df, write_stream_file, get_executed_plan

COLUMNS = "id BIGINT, name STRING"
ACTION_SCHEMA = f"{COLUMNS}, _deleted BOOLEAN, _seq BIGINT, _tie BIGINT"

names = st.sampled_from([None, "a", "b"])
seqs = st.none() | st.integers(0, 3)
action_strategy = st.tuples(
    st.integers(0, 2), names, st.booleans(), seqs, st.integers(0, 1)
)
history_strategy = st.lists(
    st.lists(action_strategy, min_size=1, unique_by=lambda action: action[0]),
    min_size=3,
    max_size=5,
)
STALE_AFTER_OVERWRITE = [
    [(0, "a", False, 3, 0)],
    [(0, "b", False, None, 0)],
    [(0, None, False, 1, 0)],
]
OVERWRITE_AFTER_STALE = [
    [(0, "a", False, 3, 0)],
    [(0, None, False, 1, 0)],
    [(0, "b", False, None, 0)],
]
LATE_WRITE_AFTER_DELETE = [
    [(0, "a", False, 1, 0)],
    [(0, None, True, 3, 0)],
    [(0, "b", False, 2, 1)],
]


def replay_history(history) -> Counter:
    rows_by_key, latest_positions = {}, {}
    for key, name, is_deleted, seq, tiebreaker in (
        action for batch in history for action in batch
    ):
        position = None if seq is None else (seq, tiebreaker)
        if position and latest_positions.get(key) and position < latest_positions[key]:
            continue
        latest_positions[key] = position or latest_positions.get(key)
        rows_by_key[key] = None if is_deleted else (key, name)
    return Counter(filter(None, rows_by_key.values()))


def test_new_table_is_empty(new_table):
    df = new_table(COLUMNS, ["id"]).read()
    assert df.dtypes == [("id", "bigint"), ("name", "string")]
    assert df.isEmpty()


def test_append_keeps_duplicate_rows_and_skips_replayed_batches(spark, new_table):
    table = new_table(COLUMNS, flush_rows=1)
    rows = [(1, "a"), (1, "a"), (None, None), (2, ""), (3, "a  ")]
    for batch in (
        Batch("job", 0),
        Batch("job", 1),
        Batch("job", 1),
        Batch("job", 0),
        Batch("other job", 0),
    ):
        table.append(create_df(spark, rows, COLUMNS), batch)
    assert to_multiset(table.read()) == Counter(rows * 3)


@settings(max_examples=6)
@given(history=history_strategy)
@example(history=STALE_AFTER_OVERWRITE)
@example(history=LATE_WRITE_AFTER_DELETE)
def test_merge_matches_sequential_replay_of_actions(spark, new_table, history):
    table = new_table(COLUMNS, ["id"])
    for batch in history:
        table.merge(create_df(spark, batch, ACTION_SCHEMA))
    assert to_multiset(table.read()) == replay_history(history)


@settings(max_examples=6)
@given(history=history_strategy, oldest=st.integers(0, 1))
@example(history=STALE_AFTER_OVERWRITE + [[(1, "a", False, 0, 0)]], oldest=1)
@example(history=OVERWRITE_AFTER_STALE + [[(1, "a", False, 0, 0)]], oldest=1)
@example(history=LATE_WRITE_AFTER_DELETE, oldest=0)
def test_compaction_does_not_affect_rows_or_later_merges(
    spark, tmp_path_factory, history, oldest
):
    table = ParquetTable(
        spark, "t", COLUMNS, str(tmp_path_factory.mktemp("table")), ["id"]
    )
    for batch in history[:-1]:
        table.merge(create_df(spark, batch, ACTION_SCHEMA))
    table.journal.compact(oldest)
    table.merge(create_df(spark, history[-1], ACTION_SCHEMA))
    assert to_multiset(table.read()) == replay_history(history)


@settings(max_examples=6)
@given(history=history_strategy)
@example(history=STALE_AFTER_OVERWRITE)
@example(history=OVERWRITE_AFTER_STALE)
@example(history=LATE_WRITE_AFTER_DELETE)
def test_changes_from_matches_diff_before_and_after_merge(
    spark, tmp_path_factory, history
):
    table = ParquetTable(
        spark, "t", COLUMNS, str(tmp_path_factory.mktemp("table")), ["id"]
    )
    for batch in history[:-1]:
        table.merge(create_df(spark, batch, ACTION_SCHEMA))
    changes = to_multiset(
        table.changes_from(create_df(spark, history[-1], ACTION_SCHEMA))
    )
    before = replay_history(history[:-1])
    after = replay_history(history)
    assert (
        Counter(change[1:] for change in changes.elements() if change[0][0] == "+")
        == after - before
    )
    assert (
        Counter(change[1:] for change in changes.elements() if change[0][0] == "-")
        == before - after
    )


def test_read_after_small_merge_does_not_shuffle_or_sort_base(spark, tmp_path):
    table = ParquetTable(spark, "t", COLUMNS, str(tmp_path), ["id"])
    table.merge(spark.range(1000).selectExpr("id", "string(id % 500) AS name"))
    table.merge(create_df(spark, [(7, "changed", False, 1, 0)], ACTION_SCHEMA))
    filtered_df = table.read().where("name = '7'")
    plan_above_base, base_scan = get_executed_plan(filtered_df).split("FileScan")[:2]
    assert "LeftAnti" in plan_above_base
    assert [
        operator
        for operator in ("Exchange", "Sort", "Window")
        if operator in plan_above_base
    ] == []
    assert (
        table.journal.parts()[0].location in base_scan
        and "EqualTo(name,7)" in base_scan
    )
    assert to_multiset(filtered_df) == Counter([(507, "7")])


def test_large_lookup_prefilters_table_before_shuffle(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_BYTES", 0)
    table = ParquetTable(spark, "t", COLUMNS, str(tmp_path), ["name"])
    table.merge(spark.range(1000).selectExpr("id", "nullif(string(id), '0') AS name"))
    matched_df = table.lookup(
        create_df(spark, [("5",), ("51",), ("5x",), (None,)], "name STRING")
    )
    assert to_multiset(matched_df) == Counter([(5, "5"), (51, "51"), (0, None)])
    prefilter_plan, scan = (
        get_executed_plan(matched_df).split("getbit")[1].split("FileScan")[:2]
    )
    assert "Exchange" not in prefilter_plan and "GreaterThanOrEqual(name,5)" in scan


def test_load_files_deduplicates_by_key(spark, new_table, tmp_path):
    write_stream_file(tmp_path / "files", [(1, "a"), (1, "b"), (1, None)], COLUMNS)
    table = new_table(COLUMNS, ["id"])
    table.load_files(str(tmp_path / "files"))
    assert to_multiset(table.read()) == Counter([(1, "b")])


def test_tiebreakers_are_compared_numerically(spark, new_table):
    table = new_table(COLUMNS, ["id"])
    for tiebreaker in ("-1, 99", "10, 0", "9, 5", "10, -1"):
        table.merge(
            spark.range(1).selectExpr(
                "id",
                f"'{tiebreaker}' AS name",
                "1 AS _seq",
                f"array({tiebreaker}) AS _tie",
            )
        )
    assert to_multiset(table.read()) == Counter([(0, "10, 0")])


def test_compaction_purges_only_tombstones_up_to_watermark(spark, tmp_path):
    table = ParquetTable(spark, "t", COLUMNS, str(tmp_path), ["id"])
    table.merge(
        create_df(
            spark,
            [(1, "a", False, 1, 0), (2, None, True, 5, 0), (3, None, True, 9, 0)],
            ACTION_SCHEMA,
        )
    )
    table.compact(settled=5)
    assert set(to_multiset(table.journal.read().select("id"))) == {(1,), (3,)}
    table.merge(create_df(spark, [(3, "late", False, 7, 0)], ACTION_SCHEMA))
    assert to_multiset(table.read()) == Counter([(1, "a")])


def test_string_keys_are_case_and_whitespace_sensitive(spark, new_table):
    table = new_table(COLUMNS, ["name"])
    table.merge(
        create_df(spark, [(1, "Bob"), (2, "bob"), (3, "Bob "), (4, "")], COLUMNS)
    )
    table.merge(create_df(spark, [(5, "Bob"), (6, " ")], COLUMNS))
    assert set(to_multiset(table.read())) == {
        (5, "Bob"),
        (2, "bob"),
        (3, "Bob "),
        (4, ""),
        (6, " "),
    }


def test_failed_append_commits_no_partial_data(spark, new_table):
    table = new_table(COLUMNS)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "IF(id = 99, raise_error('made-up failure'), 'a') AS name"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df, Batch("job", 0))
    assert table.read().isEmpty()
    assert not table.has(Batch("job", 0))


def test_lookup_returns_current_rows_for_given_keys(spark, new_table):
    table = new_table(COLUMNS, ["id"])
    table.merge(create_df(spark, [(key, "old") for key in range(6)], COLUMNS))
    table.merge(
        create_df(
            spark, [(1, "new", False, 1, 0), (2, None, True, 1, 0)], ACTION_SCHEMA
        )
    )
    keys_df = create_df(spark, [(1,), (1,), (2,), (4,), (None,), (9,)], "id BIGINT")
    assert to_multiset(table.lookup(keys_df)) == Counter([(1, "new"), (4, "old")])


def test_primary_key_determines_allowed_write_mode(spark, new_table):
    empty_df = create_df(spark, [], COLUMNS)
    with pytest.raises(ValueError, match="has a key"):
        new_table(COLUMNS, ["id"]).append(empty_df)
    with pytest.raises(ValueError, match="has no key"):
        new_table(COLUMNS).merge(empty_df)
    with pytest.raises(ValueError, match="undeclared"):
        new_table(COLUMNS, ["number"])


def test_read_raises_on_missing_declared_column(spark, tmp_path):
    write_stream_file(tmp_path, [(1, "a")], COLUMNS)
    with pytest.raises(ValueError, match=r"\['user'\]"):
        ParquetFiles(spark, "t", "id BIGINT, user STRING", str(tmp_path)).read()


def test_parquet_table_rejects_incompatible_schema_or_key(spark, tmp_path):
    def declare_table(schema, key=("id",)):
        return ParquetTable(spark, "t", schema, str(tmp_path), key)

    declare_table(COLUMNS).merge(create_df(spark, [(1, "a")], COLUMNS))
    for mismatched_table in (
        declare_table("id BIGINT, user STRING"),
        declare_table("id INT"),
        declare_table(COLUMNS, key=()),
    ):
        with pytest.raises(ValueError, match="is declared with"):
            mismatched_table.read()
    assert to_multiset(declare_table("id BIGINT").read()) == Counter([(1,)])
    with pytest.raises(ValueError, match="would lose"):
        declare_table("id BIGINT").compact()


@pytest.mark.parametrize("stored_columns", [COLUMNS, "id INT, name STRING"])
def test_loaded_files_are_not_modified(spark, tmp_path, stored_columns):
    write_stream_file(tmp_path / "files", [(1, "a"), (2, "b")], stored_columns)
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "files").iterdir()
    }
    table = ParquetTable(spark, "t", COLUMNS, str(tmp_path / "table"), ["id"])
    table.load_files(str(tmp_path / "files"))
    table.merge(create_df(spark, [(1, None, True, 5, 0)], ACTION_SCHEMA))
    table.compact()
    assert to_multiset(table.read()) == Counter([(2, "b")])
    assert "Exchange" not in get_executed_plan(table.read())
    assert {
        file: file.read_bytes() for file in (tmp_path / "files").iterdir()
    } == original_contents


def test_auto_compaction_bounds_part_count_and_preserves_reader_snapshots(
    spark, tmp_path
):
    log = Journal(spark, str(tmp_path))
    log.append(spark.range(0, 1))
    snapshot_df = log.read()
    for i in range(1, 20):
        log.append(spark.range(i, i + 1))
        assert len(log.parts()) <= journal.MAX_OPEN_PARTS
    assert to_multiset(Journal(spark, str(tmp_path)).read()) == to_multiset(
        spark.range(20)
    )
    assert snapshot_df.count() == 1
    active_paths = {tmp_path / part.location for part in log.parts()}
    assert (
        set(map(Path, log.unused_paths(kept_versions=1)))
        == set((tmp_path / "parts").iterdir()) - active_paths
        != set()
    )
    assert log.unused_paths(kept_versions=100) == []


def test_second_concurrent_commit_fails(spark, tmp_path, monkeypatch):
    slow_writer = Journal(spark, str(tmp_path))
    fast_writer = Journal(spark, str(tmp_path))
    original_write_part = slow_writer._write_part

    def write_part_with_concurrent_commit(base, df):
        part = original_write_part(base, df)
        assert fast_writer.unused_paths(kept_versions=1) == []
        fast_writer.append(df, Batch("job", 0))
        return part

    monkeypatch.setattr(slow_writer, "_write_part", write_part_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(3), Batch("job", 0))
    assert slow_writer.read().count() == 3


def test_quarantine_merges_schemas_across_writes(spark, tmp_path):
    quarantine = Journal(spark, str(tmp_path))
    quarantine.append(create_df(spark, [(1,)], "id BIGINT"))
    quarantine.append(create_df(spark, [("a",)], "name STRING"))
    quarantine.compact()
    assert set(to_multiset(quarantine.read().select("id", "name"))) == {
        (1, None),
        (None, "a"),
    }


def test_partitioned_files_can_be_loaded_and_appended_to(spark, tmp_path):
    create_df(spark, [(1, "a", 7)], f"{COLUMNS}, day INT").write.partitionBy(
        "day", "name"
    ).parquet(str(tmp_path / "files"))
    table = ParquetTable(spark, "t", "name STRING, id BIGINT", str(tmp_path / "table"))
    table.load_files(str(tmp_path / "files"))
    table.append(create_df(spark, [(2, "b")], COLUMNS))
    assert set(to_multiset(table.read())) == {("a", 1), ("b", 2)}


def test_auto_compaction_skips_full_append_only_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FULL_PART_BYTES", 1)
    monkeypatch.setattr(journal, "MAX_OPEN_PARTS", 1)
    log = Journal(spark, str(tmp_path))
    for _ in range(3):
        log.append(spark.range(1))
    assert len(log.parts()) == 3


def test_text_log_round_trips_all_lines(spark, tmp_path):
    lines = [
        (1, "+I[7, Bob]"),
        (-2, ""),
        (None, "a\tb"),
        (3, "a\r\nb\n"),
        (4, "\x1e\n\x1e\x1f\x1e"),
        (5, "\\n é"),
    ]
    log = TextLog(spark, str(tmp_path))
    log.append(create_df(spark, lines, "seq BIGINT, line STRING"))
    assert to_multiset(log.read()) == Counter(lines)
    assert any(
        "1\t+I[7, Bob]" in file.read_text(encoding="utf-8")
        for file in tmp_path.glob("parts/*/*.txt")
    )


def test_text_log_files_are_sorted_before_and_after_compaction(
    spark, tmp_path, without_coalescing
):
    lines = [(seq, f"{op}[{seq}]") for seq in range(120) for op in ("-U", "+U")]
    log = TextLog(spark, str(tmp_path))

    def read_raw_text() -> str:
        part_dirs = (tmp_path / part.location for part in log.journal.parts())
        return "".join(
            file.read_text()
            for part_dir in part_dirs
            for file in sorted(part_dir.glob("*.txt"))
        )

    for batch in (lines[:40], lines[40:]):
        log.append(
            create_df(spark, reversed(batch), "seq BIGINT, line STRING").repartition(5)
        )
    assert read_raw_text() == (
        expected := "".join(f"{seq}\t{line}\x1e\n" for seq, line in lines)
    )
    log.journal.compact()
    assert read_raw_text() == expected


def test_console_prints_in_seq_order_with_retractions_first(spark, monkeypatch, capsys):
    def map_in_arrow_on_driver(df, func, schema):
        list(func(df.toArrow().to_batches()))
        return df.limit(0)

    lines_df = create_df(
        spark,
        [(2, "+U[Bob, 2]"), (2, "-U[Bob, 1]"), (1, "+I[é, 1]")],
        "seq BIGINT, line STRING",
    )
    monkeypatch.setattr(type(lines_df), "mapInArrow", map_in_arrow_on_driver)
    Console().append(lines_df)
    assert capsys.readouterr().out == "+I[é, 1]\n-U[Bob, 1]\n+U[Bob, 2]\n"
