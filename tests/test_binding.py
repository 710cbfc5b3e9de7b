"""Tests for column resolution, positional inserts, and conversion to append and changelog streams."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickwake.jobs.maintenance import write_back
from clickwake.operators.binding import BindingError, insert
from clickwake.operators.relational import UnknownColumnError, select, sql
from clickwake.operators.screening import RejectedRowsError
from clickwake.queries.click_counts import COUNT_CHANGE_COLUMNS
from clickwake.queries.shop import ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.sources.files import stream_files
from clickwake.streaming.counting import for_each_count_change
from clickwake.streaming.handoff import to_append_stream, to_changelog_stream
from clickwake.streaming.ingest import insert_stream
from clickwake.streaming.progress import JobCheckpoint, await_all
from clickwake.tables import Journal, Outbox
from tests.support import to_multiset, create_df, write_stream_file

TABLE_COLUMNS = "record_id INT, user_name STRING, url STRING"
CLICK_COLUMNS = "id BIGINT, url STRING, user_name STRING"
CHANGE_COLUMNS = "op STRING, seq BIGINT, name STRING"


@pytest.mark.parametrize("streaming", [False, True])
def test_missing_user_column_does_not_resolve_to_current_user(
    spark, tmp_path, streaming
):
    write_stream_file(tmp_path, [], CLICK_COLUMNS)
    df = (
        stream_files(spark, str(tmp_path), CLICK_COLUMNS)
        if streaming
        else create_df(spark, [], CLICK_COLUMNS)
    )
    for query in (
        "SELECT user, url FROM {t}",
        "SELECT `user` AS u FROM {t}",
        "SELECT url FROM {t} WHERE user = 'Bob'",
    ):
        with pytest.raises(UnknownColumnError):
            sql(spark, query, t=df)
    for column in ("user", F.upper("user")):
        with pytest.raises(UnknownColumnError):
            select(df, column)
    with pytest.raises(AnalysisException):
        select(df, "page")


def test_selects_existing_user_column(spark):
    df = create_df(spark, [("Bob",)], "user STRING")
    assert (
        to_multiset(sql(spark, "SELECT user FROM {t}", t=df))
        == to_multiset(select(df, "user"))
        == Counter([("Bob",)])
    )


def test_insert_binds_columns_by_position_and_quarantines_overflow(
    spark, new_table, tmp_path
):
    valid_rows = [(None, "a", "b"), (-(2**31), None, ""), (2**31 - 1, "a", None)]
    overflow_rows = [(2**31, "a", "b"), (-(2**31) - 1, "a", "b")]
    table = new_table(TABLE_COLUMNS)
    quarantine = Journal(spark, str(tmp_path / "quarantine"))
    insert(
        table,
        create_df(spark, valid_rows + overflow_rows, CLICK_COLUMNS),
        quarantine=quarantine,
    )
    assert to_multiset(table.read()) == Counter(valid_rows)
    assert to_multiset(quarantine.read()) == Counter(
        (*row, "out_of_range") for row in overflow_rows
    )


def test_insert_with_column_list_sets_omitted_columns_to_null(spark, new_table):
    table = new_table(TABLE_COLUMNS)
    insert(
        table,
        create_df(spark, [("./start", "Bob")], "a STRING, b STRING"),
        ["url", "user_name"],
    )
    assert to_multiset(table.read()) == Counter([(None, "Bob", "./start")])


def test_invalid_insert_writes_nothing(spark, new_table):
    table = new_table(TABLE_COLUMNS, ["record_id"])
    names_df = create_df(spark, [("Bob",)], "user_name STRING")
    for columns in (None, ["user"], ["record_id"], ["url", "url"]):
        with pytest.raises(BindingError):
            insert(table, names_df, columns)
    for bad_id, reason in ((2**31, "out_of_range"), (None, "null_value")):
        with pytest.raises(RejectedRowsError, match=reason):
            insert(
                table,
                create_df(spark, [(1, "a", "b"), (bad_id, "a", "b")], CLICK_COLUMNS),
            )
    with pytest.raises(UnknownColumnError):
        write_back(table, "user", "Bob")
    assert table.read().isEmpty()


def test_batch_and_streaming_inserts_by_table_name_are_visible(
    spark, new_table, tmp_path
):
    table = new_table(CLICK_COLUMNS)
    table.declare()
    insert(table.name.upper(), create_df(spark, [(1, "a", "b")], CLICK_COLUMNS))
    assert spark.table(table.name).count() == 1
    write_stream_file(tmp_path / "landing", [(2, "c", "d")], CLICK_COLUMNS)
    clicks_df = stream_files(spark, str(tmp_path / "landing"), CLICK_COLUMNS)
    await_all(insert_stream(clicks_df, table.name, Workspace(spark).progress()))
    assert to_multiset(sql(spark, f"SELECT id FROM {table.name}")) == Counter(
        [(1,), (2,)]
    )


def test_rejects_unregistered_table_name_before_writing(spark, tmp_path):
    write_stream_file(tmp_path / "landing", [(1, "a", "b")], CLICK_COLUMNS)
    with pytest.raises(LookupError, match="nowhere"):
        insert("nowhere", create_df(spark, [(1, "a", "b")], CLICK_COLUMNS))
    with pytest.raises(LookupError, match="nowhere"):
        insert_stream(
            stream_files(spark, f"{tmp_path}/landing", CLICK_COLUMNS),
            "nowhere",
            JobCheckpoint(spark, f"{tmp_path}/job"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


@pytest.mark.parametrize("partitions", [1, 4])
def test_insert_deduplicates_by_key_keeping_max_row(spark, new_table, partitions):
    table = new_table(TABLE_COLUMNS, ["record_id"])
    rows = [(1, "b", None), (1, "b", ""), (1, "a", "z"), (1, None, "z")]
    insert(table, create_df(spark, rows, CLICK_COLUMNS).repartition(partitions))
    assert to_multiset(table.read()) == Counter([(1, "b", "")])


def test_converting_stream_to_changelog_requires_sequence_column(spark, tmp_path):
    write_stream_file(tmp_path, [(7, "a", "b")], CLICK_COLUMNS)
    clicks_df = stream_files(spark, str(tmp_path), CLICK_COLUMNS)
    unused_path = str(tmp_path / "unused")
    with pytest.raises(ValueError, match="positions"):
        to_changelog_stream(clicks_df, unused_path)
    assert to_multiset(
        Workspace(spark).consume(to_changelog_stream(clicks_df, unused_path, "id"))
    ) == Counter([("+I", 7, "a", "b")])


def test_append_stream_rejects_running_count_changelog(spark, awkward_dir):
    workspace = Workspace(spark)
    outbox = Outbox(spark, workspace.path("steps"), COUNT_CHANGE_COLUMNS)
    await_all(
        for_each_count_change(
            ShopDataset(spark, awkward_dir).clicks(streaming=True),
            outbox.append,
            workspace.progress(),
        )
    )
    with pytest.raises(Exception, match="cannot carry the change"):
        Workspace(spark).consume(
            to_append_stream(outbox.follow(), workspace.path("unused"))
        )


def test_append_stream_rejects_updates(spark, tmp_path):
    inserts = [("+I", 1, "a"), ("+I", 2, "a")]
    updates = [("-U", 3, "a"), ("+U", 3, "b")]
    actual = Workspace(spark).consume(
        to_append_stream(
            create_df(spark, inserts, CHANGE_COLUMNS), str(tmp_path / "inserts")
        )
    )
    assert to_multiset(actual) == Counter([("a",)] * 2)
    with pytest.raises(Exception, match="cannot carry the change"):
        to_append_stream(
            create_df(spark, inserts + updates, CHANGE_COLUMNS),
            str(tmp_path / "updates"),
        )

    counts_df = (
        stream_files(spark, str(tmp_path / "inserts"), "name STRING")
        .groupBy("name")
        .count()
    )
    with pytest.raises(AnalysisException):
        Workspace(spark).consume(to_append_stream(counts_df, str(tmp_path / "counts")))


def test_changelog_stream_emits_updates(spark, tmp_path):
    changes = [("+I", 1, "a"), ("-U", 3, "a"), ("+U", 3, "b")]
    actual = Workspace(spark).consume(
        to_changelog_stream(
            create_df(spark, changes, CHANGE_COLUMNS), str(tmp_path / "changes")
        )
    )
    assert to_multiset(actual) == Counter(changes)
