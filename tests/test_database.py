"""Tests for JDBC tables: partitioned reads, exact-match filters, transactions and credentials."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickwake.jobs.settings import open_target
from clickwake.operators.relational import where_equal
from clickwake.tables import Batch, JdbcTable
from tests.support import to_multiset, create_df, get_executed_plan

COLUMNS = "id BIGINT, name STRING"


def execute(spark, database, *statements):
    with database.connect(spark) as connection:
        for statement in statements:
            connection.execute(statement)


def count_staging_tables(spark, database) -> int:
    with database.connect(spark) as connection:
        return connection.integers(
            "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE '%STAGE%'"
        )[0][0]


@pytest.mark.parametrize("readers", [1, 3, 8])
def test_partitioned_read_balances_skewed_ids_without_losing_rows(
    spark, database, readers
):
    ids = [
        None,
        None,
        -(2**63),
        2**63 - 1,
        *range(800),
        *range(10),
        *range(2**40, 2**40 + 400),
    ]
    rows = [(key, "a") for key in ids]
    table = JdbcTable(spark, "clumps", COLUMNS, database, connections=readers)
    table.append(create_df(spark, rows, COLUMNS))
    assert to_multiset(table.read()) == Counter(rows)
    partition_sizes = to_multiset(table.read().select(F.spark_partition_id()))
    assert len(partition_sizes) == readers
    assert max(partition_sizes.values()) <= 1.5 * len(rows) / readers


def test_partitioned_read_balances_hot_and_null_keys(spark, database):
    rows = [
        (key, "x" * (i % 60))
        for i, key in enumerate([*[7] * 300, *[None] * 300, *range(300)])
    ]
    table = JdbcTable(spark, "hot", COLUMNS, database, connections=9)
    table.append(create_df(spark, rows, COLUMNS))
    assert to_multiset(table.read()) == Counter(rows)
    assert (
        max(to_multiset(table.read().select(F.spark_partition_id())).values())
        <= 1.5 * len(rows) / 9
    )


@pytest.mark.parametrize("made_by_others", [False, True])
def test_string_keyed_table_is_partitioned_by_key_only(spark, database, made_by_others):
    if made_by_others:
        execute(spark, database, "CREATE TABLE stock (id BIGINT, name VARCHAR(20))")
    table = JdbcTable(spark, "stock", COLUMNS, database, key=["name"], connections=4)
    names = ["", "o'Neil", "Bob", "Bob ", *(f"item {i}'" for i in range(200))]
    partition_assignments = []
    for first_id in (0, 1000):
        table.merge(create_df(spark, enumerate(names, first_id), COLUMNS))
        assert to_multiset(table.read()) == Counter(enumerate(names, first_id))
        partition_assignments.append(
            to_multiset(table.read().select("name", F.spark_partition_id()))
        )
        names.reverse()
    assert partition_assignments[0] == partition_assignments[1]
    assert (
        max(
            Counter(
                partition_id for _, partition_id in partition_assignments[0]
            ).values()
        )
        <= 1.5 * len(names) / 4
    )


def test_upsert_preserves_existing_table_schema(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE people (note VARCHAR(9), name VARCHAR(9), id INT PRIMARY KEY)",
        "INSERT INTO people VALUES ('x', 'old', 1), ('x', 'kept', 2)",
        "CREATE TABLE pets (owner INT REFERENCES people)",
        "INSERT INTO pets VALUES (1)",
    )
    table = JdbcTable(spark, "people", COLUMNS, database, key=["id"])
    table.merge(create_df(spark, [(1, None), (3, "new")], COLUMNS))
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
    assert set(to_multiset(table.read())) == {(1, None), (2, "kept"), (3, "new")}
    notes_df = JdbcTable(spark, "people", "id INT, note STRING", database).read()
    assert set(to_multiset(notes_df)) == {(1, "x"), (2, "x"), (3, None)}


def test_failed_merge_is_rolled_back(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE short (id BIGINT, name VARCHAR(3))",
        "INSERT INTO short VALUES (1, 'old')",
    )
    table = JdbcTable(spark, "short", COLUMNS, database, key=["id"])
    with pytest.raises(Exception, match="truncation"):
        table.merge(
            create_df(spark, [(1, "new"), (2, "too long")], COLUMNS), Batch("job", 0)
        )
    assert to_multiset(table.read()) == Counter([(1, "old")])
    assert not table.has(Batch("job", 0))
    assert count_staging_tables(spark, database) == 0


def test_duplicate_task_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    staging_tables = []

    def write_first_staging_table_twice(writer, url, table, properties):
        staging_tables.append(table)
        for _ in range(2 if len(staging_tables) == 1 else 1):
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_first_staging_table_twice)
    table = JdbcTable(spark, "once", COLUMNS, database)
    rows = [(1, "a"), (1, "a"), (2, None)]
    table.append(create_df(spark, rows, COLUMNS))
    assert to_multiset(table.read()) == Counter(rows)
    assert len(staging_tables) == 2
    assert count_staging_tables(spark, database) == 0


def test_equality_filter_is_pushed_down_and_matches_exactly(spark, database):
    table = JdbcTable(spark, "names", COLUMNS, database)
    table.append(
        create_df(spark, enumerate(["Bob", "Bob", "Bob ", "bob", None]), COLUMNS)
    )
    filtered_df = where_equal(table.read().select("name"), "name", "Bob")
    assert "EqualTo(name,Bob)" in get_executed_plan(filtered_df)
    assert "ReadSchema: struct<name:string>" in get_executed_plan(filtered_df)
    assert to_multiset(filtered_df) == Counter([("Bob",)] * 2)


def test_timestamp_ntz_round_trips(spark, database):
    table = JdbcTable(spark, "hours", "start TIMESTAMP_NTZ", database)
    rows = [(datetime(2025, 3, 9, 2, 30, 0, 1),)]
    table.append(create_df(spark, rows, "start TIMESTAMP_NTZ"))
    assert to_multiset(table.read()) == Counter(rows)


def test_missing_table_or_column_raises(spark, database):
    with pytest.raises(LookupError):
        JdbcTable(spark, "narrow", COLUMNS, database).read()
    execute(spark, database, "CREATE TABLE narrow (id BIGINT)")
    for operation in (JdbcTable.read, JdbcTable.create):
        with pytest.raises(ValueError, match=r"\['user'\]"):
            operation(JdbcTable(spark, "narrow", "id BIGINT, user STRING", database))


def test_credentials_do_not_leak_into_plans_reprs_or_errors(
    spark, database, monkeypatch, capsys
):
    # Dummy credentials for this test only.
    secret = "made-up-secret"
    monkeypatch.setenv("SHOP_PASSWORD", secret)
    settings = {
        "url": f"{database.url};password={secret}",
        "user": "tester",
        "password_env": "SHOP_PASSWORD",
    }
    table = open_target(spark, "guarded", COLUMNS, settings)
    table.read().explain(extended=True)
    assert table.database.password == secret
    assert secret not in capsys.readouterr().out + repr(table) + repr(table.database)

    unreachable_db = replace(
        table.database, url=f"jdbc:nothing://host/shop?password={secret}"
    )
    with pytest.raises(Exception) as exc_info:
        JdbcTable(spark, "guarded", COLUMNS, unreachable_db).read()
    assert secret not in str(exc_info.value)
