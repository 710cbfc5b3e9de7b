"""End-to-end tests that run each job from its settings, as a user would."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tomllib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickwake.__main__ import main
from clickwake.jobs.click_app import CLICK_SCHEMA, ClickApp
from clickwake.jobs.maintenance import run_copy, run_repair
from clickwake.jobs.replication import start_replication
from clickwake.jobs.settings import SettingsError, open_target
from clickwake.operators.binding import BindingError
from clickwake.operators.relational import UnknownColumnError
from clickwake.queries.click_counts import STORED_COUNTS_SQL
from clickwake.sources.files import stream_files
from clickwake.streaming.handoff import append_and_read_stream
from clickwake.streaming.ingest import append_stream
from clickwake.streaming.progress import JobCheckpoint, await_all
from clickwake.streaming.routing import (
    read_route_stream,
    route_tables,
    read_routed_lines,
)
from clickwake.tables import JdbcTable, Journal, TextLog
from tests.support import assert_equals_sql, to_multiset, create_df, write_stream_file

REPO_ROOT = Path(__file__).parent.parent
CLICK_EVENT_COLUMNS = "id BIGINT, username STRING, url STRING"


@pytest.fixture
def example(tmp_path, database, monkeypatch):
    """Return a loader for example settings, adapted to run once against the test's directory and database."""
    # Dummy password for tests only.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up-secret")

    def load_settings(filename: str) -> dict:
        settings = tomllib.loads(
            (REPO_ROOT / "examples" / filename)
            .read_text()
            .replace("hdfs:///shop", str(tmp_path))
        )
        del settings["progress"]["every"]
        for section in settings.values():
            if isinstance(section, dict) and "url" in section:
                section["url"] = database.url
        return settings

    return load_settings


def write_change_events(settings, *events: tuple) -> None:
    """Write `(op, seq, before, after)` CDC events to a new JSON file in the log directory."""
    log_dir = Path(settings["log"]["path"])
    log_dir.mkdir(parents=True, exist_ok=True)
    with (log_dir / f"{len(list(log_dir.iterdir()))}.json").open("w") as file:
        for op, seq, *rows in events:
            before, after = (
                row and dict(zip(["record_id", "user_name", "url"], row))
                for row in rows
            )
            source = {"db": "shop", "table": "click"}
            print(
                json.dumps(
                    {
                        "op": op,
                        "seq": seq,
                        "source": source,
                        "before": before,
                        "after": after,
                    }
                ),
                file=file,
            )


def test_demo_prints_count_changes_in_order(tmp_path):
    demo_toml = (
        (REPO_ROOT / "examples" / "clicks_demo.toml")
        .read_text()
        .replace('every = "3 seconds"', "")
    )
    duplicate_and_null_ids = (
        '[clicks]\nselect = ["username", "url", "nullif(id % 3, 0) AS id"]'
    )
    demo_toml = demo_toml.replace("[clicks]", duplicate_and_null_ids).replace(
        "per_batch = 3", "per_batch = 60"
    )
    (tmp_path / "once.toml").write_text(demo_toml)
    command = [sys.executable, "-m", "clickwake", "clicks", "once.toml"]
    environment = os.environ | {"PYTHONPATH": str(REPO_ROOT)}
    output = subprocess.check_output(
        command, cwd=tmp_path, env=environment, stderr=subprocess.STDOUT, timeout=300
    )
    counts = Counter()
    for line in output.decode().splitlines():
        if line[:3] in ("+I[", "-U[", "+U["):
            user, count = line[3:-1].split(", ")
            counts[user] += line[0] == "+"
            assert int(count) == counts[user]
    assert counts.total() == 60


def test_click_sinks_resume_independently_and_write_back_runs_once(spark, example):
    settings = example("clicks_to_database.toml") | {"write_back": "Bob"}
    landing_dir = Path(settings["clicks"]["path"])
    write_stream_file(
        landing_dir, [(1, "Bob", "./start"), (2**31, "Mary", None)], CLICK_EVENT_COLUMNS
    )
    app = ClickApp(spark, settings)
    app.table.append(
        create_df(spark, [(9, "Bob", "./old"), (9, "Bob ", None)], CLICK_SCHEMA)
    )
    await_all(*app.start())

    write_stream_file(landing_dir, [(2, "Bob", "./basket")], CLICK_EVENT_COLUMNS)
    await_all(app.start_counting())
    assert set(to_multiset(app.report())) == {
        ("Bob", 3, 2, 2),
        ("Bob ", 1, 0, None),
        ("Mary", 0, 0, 0),
    }
    await_all(*ClickApp(spark, settings).start())
    assert set(to_multiset(app.report())) == {
        ("Bob", 4, 3, 2),
        ("Bob ", 1, 0, None),
        ("Mary", 0, 0, 0),
    }
    quarantined_df = Journal(spark, f"{settings['quarantine']['path']}/table").read()
    assert to_multiset(quarantined_df) == Counter(
        [(2**31, "Mary", None, "out_of_range")]
    )


@pytest.mark.parametrize("store", ["parquet", "database"])
def test_null_and_long_names_are_counted_in_every_store(spark, example, store):
    settings = example("clicks_to_database.toml")
    long_name = "x" * 999
    if store == "database":
        settings["counts"] = settings["table"] | {"table": "user_counts"}
    for _ in range(2):
        write_stream_file(
            Path(settings["clicks"]["path"]),
            [(1, name, "") for name in ("null", None, long_name, long_name + " ")],
            CLICK_EVENT_COLUMNS,
        )
        await_all(*(app := ClickApp(spark, settings)).start())
    assert to_multiset(app.counts.read()) == Counter(
        [("null", 2), (None, 2), (long_name, 2), (long_name + " ", 2)]
    )


@pytest.mark.parametrize(
    "job", [run_copy, run_repair, lambda *args: await_all(start_replication(*args))]
)
@pytest.mark.parametrize("store", ["parquet", "database"])
def test_source_rows_are_deduplicated_by_key(spark, example, tmp_path, store, job):
    write_stream_file(
        tmp_path / "export",
        [(1, "b", None), (2, None, None), (None, "no key", None), (1, None, "z")],
        CLICK_SCHEMA,
    )
    write_stream_file(
        tmp_path / "export",
        [(1, "b", ""), (1, "a", "z"), (2, None, None)],
        CLICK_SCHEMA,
    )
    settings = example("replicate.toml") | {
        "columns": CLICK_SCHEMA,
        "source": {"files": str(tmp_path / "export")},
    }
    if store == "parquet":
        settings["target"] = {"path": str(tmp_path / "copy")}
    write_change_events(settings)
    job(spark, settings)
    replica = open_target(
        spark, "copy", CLICK_SCHEMA, settings["target"], ["record_id"]
    )
    assert to_multiset(replica.read()) == Counter([(1, "b", ""), (2, None, None)])
    assert to_multiset(
        Journal(spark, settings["quarantine"]["path"]).read().select("user_name")
    ) == Counter([("no key",)])


def test_click_app_validates_column_bindings_before_writing(spark, example, tmp_path):
    settings = example("clicks_to_database.toml") | {
        "columns": "user_name STRING",
        "write_back": "Bob",
    }
    write_stream_file(Path(settings["clicks"]["path"]), [], CLICK_EVENT_COLUMNS)
    with pytest.raises(BindingError):
        ClickApp(spark, settings)
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    await_all(*ClickApp(spark, settings | {"columns": CLICK_SCHEMA}).start())


def test_late_and_null_id_clicks_are_printed_on_arrival(spark, example, tmp_path):
    settings = example("clicks_to_database.toml") | {
        "print": {"path": str(tmp_path / "printed")}
    }
    for click_ids in ([5], [None, 4]):
        write_stream_file(
            Path(settings["clicks"]["path"]),
            [(click_id, "Bob", "./start") for click_id in click_ids],
            CLICK_EVENT_COLUMNS,
        )
        await_all(ClickApp(spark, settings).start_printing())
    assert to_multiset(TextLog(spark, settings["print"]["path"]).read()) == Counter(
        [
            (5, "+I[Bob, 1]"),
            (4, "-U[Bob, 1]"),
            (4, "+U[Bob, 2]"),
            (None, "-U[Bob, 2]"),
            (None, "+U[Bob, 3]"),
        ]
    )


def test_changes_during_snapshot_are_replicated(spark, example, monkeypatch):
    settings = example("replicate.toml")
    source = open_target(
        spark, "source", CLICK_SCHEMA, settings["source"], ["record_id"]
    )
    replica = open_target(
        spark, "copy", CLICK_SCHEMA, settings["target"], ["record_id"]
    )
    source.merge(create_df(spark, [(1, "a", None), (2, "b", None)], CLICK_SCHEMA))
    write_change_events(settings, ("c", 10, None, (2, "b", None)))
    original_read, scans = JdbcTable.read, []

    def read_with_concurrent_writes(table):
        # The scan sees the update of row 1, but misses the delete of row 2 and the insert of row 3.
        scans.append(table)
        source.merge(create_df(spark, [(1, "caught", None)], CLICK_SCHEMA))
        update = ("u", 11, (1, "a", None), (1, "caught", None))
        write_change_events(
            settings,
            update,
            ("d", 12, (2, "b", None), None),
            ("c", 13, None, (3, "missed", None)),
        )
        return original_read(table)

    monkeypatch.setattr(JdbcTable, "read", read_with_concurrent_writes)
    await_all(start_replication(spark, settings))
    assert set(to_multiset(replica.read())) == {
        (1, "caught", None),
        (3, "missed", None),
    }

    write_change_events(
        settings, ("u", 14, (3, "missed", None), (4, "moved", "./start"))
    )
    await_all(start_replication(spark, settings))
    assert set(to_multiset(replica.read())) == {
        (1, "caught", None),
        (4, "moved", "./start"),
    }
    assert len(scans) == 1


def test_replication_is_idempotent_without_checkpoint(spark, example, tmp_path):
    write_stream_file(
        tmp_path / "export",
        [(1, "a", None, 10), (2, "b", None, 10)],
        f"{CLICK_SCHEMA}, taken_at BIGINT",
    )
    settings = example("replicate.toml")
    settings["source"] = {
        "files": str(tmp_path / "export"),
        "position_column": "taken_at",
    }
    write_change_events(settings, ("d", 9, (2, "x", None), None))
    write_change_events(
        settings, ("d", 11, (1, "a", None), None), ("c", 12, None, (3, "c", None))
    )
    replica = open_target(
        spark, "copy", CLICK_SCHEMA, settings["target"], ["record_id"]
    )
    replica.merge(
        create_df(spark, [(2, "stale", None), (7, "only here", None)], CLICK_SCHEMA)
    )
    for attempt in ("first", "second"):
        await_all(
            start_replication(
                spark, settings | {"progress": {"path": str(tmp_path / attempt)}}
            )
        )
        assert set(to_multiset(replica.read())) == {
            (2, "b", None),
            (3, "c", None),
            (7, "only here", None),
        }


def test_invalid_event_fails_replication_without_quarantine(spark, example):
    settings = example("replicate.toml")
    del settings["quarantine"], settings["source"]
    write_change_events(settings, ("c", 1, None, (1, "a", None)), ("c", 2, None, None))
    with pytest.raises(StreamingQueryException, match="no_image"):
        await_all(start_replication(spark, settings))
    assert (
        open_target(spark, "copy", CLICK_SCHEMA, settings["target"], ["record_id"])
        .read()
        .isEmpty()
    )


def test_misspelled_and_missing_settings_are_rejected(spark, example):
    settings = example("replicate.toml")
    with pytest.raises(SettingsError, match="sources"):
        start_replication(spark, settings | {"sources": settings["source"]})
    with pytest.raises(SettingsError, match="positions"):
        start_replication(
            spark, settings | {"log": settings["log"] | {"positions": "binlog"}}
        )
    write_change_events(settings)
    with pytest.raises(SettingsError, match="position_col"):
        start_replication(
            spark,
            settings | {"source": {"files": "export", "position_col": "taken_at"}},
        )
    with pytest.raises(UnknownColumnError):
        start_replication(spark, settings | {"where": "user = 'Bob'"})
    with pytest.raises(SettingsError, match="missing.*progress"):
        ClickApp(spark, {"clicks": {}, "table": {}})


def test_replication_supports_print_sink_instead_of_target(spark, example, tmp_path):
    settings = example("replicate.toml") | {
        "print": {"path": str(tmp_path / "printed")}
    }
    with pytest.raises(SettingsError, match="target"):
        start_replication(spark, settings)
    del settings["source"], settings["target"]
    write_change_events(
        settings, ("r", 1, None, (1, "a", None)), ("d", 2, (1, "a", None), None)
    )
    await_all(start_replication(spark, settings))
    printed_df = TextLog(spark, settings["print"]["path"]).read()
    assert to_multiset(printed_df) == Counter(
        [(1, "+I[1, a, null]"), (2, "-D[1, a, null]")]
    )


def test_copy_keeps_extra_rows_and_repair_removes_them(spark, tmp_path):
    write_stream_file(
        tmp_path / "source",
        [(1, "a", None), (2, None, ""), (9, "unwanted", None)],
        CLICK_SCHEMA,
    )
    replica = open_target(
        spark, "copy", CLICK_SCHEMA, {"path": str(tmp_path / "copy")}, ["record_id"]
    )
    replica.merge(
        create_df(spark, [(2, "stale", None), (3, "extra", None)], CLICK_SCHEMA)
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        columns = "{CLICK_SCHEMA}"
        key = ["record_id"]
        where = "record_id < 9"
        source.files = "{tmp_path}/source"
        target.path = "{tmp_path}/copy"
    """)
    main(["copy", str(settings_path)])
    assert set(to_multiset(replica.read())) == {
        (1, "a", None),
        (2, None, ""),
        (3, "extra", None),
    }
    main(["repair", str(settings_path)])
    assert set(to_multiset(replica.read())) == {(1, "a", None), (2, None, "")}


def test_repair_rejects_missing_source(spark, tmp_path):
    table_settings = {
        name: {"path": str(tmp_path / name)} for name in ("source", "target")
    }
    source, replica = (
        open_target(spark, name, CLICK_SCHEMA, section, ["record_id"])
        for name, section in table_settings.items()
    )
    table_settings["source"]["position_column"] = "only_for_replication"
    settings = {"columns": CLICK_SCHEMA, "key": ["record_id"], **table_settings}
    replica.merge(create_df(spark, [(1, "a", None)], CLICK_SCHEMA))
    with pytest.raises(LookupError):
        run_repair(spark, settings)
    assert replica.read().count() == 1

    source.merge(create_df(spark, [], CLICK_SCHEMA))
    assert to_multiset(run_repair(spark, settings)) == Counter([("-D", 1, "a", None)])


def test_cli_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "click_counts.stored_counts",
            awkward_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert_equals_sql(
        spark.read.parquet(str(tmp_path / "counts")), awkward_dir, STORED_COUNTS_SQL
    )
    with pytest.raises(SystemExit):
        main(["query", "click_counts.nothing", awkward_dir])


def test_readme_example_runs(spark, tmp_path):
    source = {"db": "shop", "table": "orders"}
    event = {
        "op": "c",
        "seq": 1,
        "source": source,
        "after": {"order_id": 7, "status": "new"},
    }
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "0.json").write_text(json.dumps(event))
    namespace = {"spark": spark, "root": tmp_path}
    exec(
        (REPO_ROOT / "README.md").read_text().split("```python")[1].split("```")[0],
        namespace,
    )
    assert to_multiset(namespace["copy"].read()) == Counter([(7, "new")])


def test_downstream_consumer_catches_up_after_pause(spark, tmp_path):
    checkpoint = JobCheckpoint(spark, str(tmp_path / "progress"))
    sink = Journal(spark, str(tmp_path / "received"))
    for click_id, run_consumer in ((1, True), (2, False), (3, True)):
        write_stream_file(
            tmp_path / "landing", [(click_id, "Bob", None)], CLICK_EVENT_COLUMNS
        )
        clicks_df = stream_files(spark, str(tmp_path / "landing"), CLICK_EVENT_COLUMNS)
        append_query, inserts_df = append_and_read_stream(
            clicks_df, str(tmp_path / "table"), checkpoint.of("store")
        )
        await_all(append_query)
        if run_consumer:
            await_all(append_stream(inserts_df, sink, checkpoint.of("follow")))
    assert to_multiset(sink.read().select("id")) == Counter([(1,), (2,), (3,)])


def test_routing_resumes_and_writes_one_partition_per_table(spark, tmp_path):
    schema = "line_no BIGINT, payload STRING"
    routed_path = str(tmp_path / "routed")
    checkpoint = JobCheckpoint(spark, str(tmp_path / "progress"))
    sink = Journal(spark, str(tmp_path / "received"))
    tables = [("a", "click"), ("a", "Click"), ("a.b", "c"), ("a", "b.c")]
    tables += [("", ""), ("../..", "007"), ("é" * 400, "_x")]
    lines = list(
        enumerate(
            [
                None,
                *(
                    json.dumps({"source": {"db": db, "table": table}})
                    for db, table in tables
                ),
            ]
        )
    )
    for batch in (lines[:3], lines[3:]):
        write_stream_file(tmp_path / "landing", batch, schema)
        await_all(
            route_tables(
                stream_files(spark, str(tmp_path / "landing"), schema),
                routed_path,
                checkpoint.of("route"),
            )
        )
    assert to_multiset(
        read_routed_lines(spark, routed_path).select("src_db", "src_table")
    ) == Counter([(None, None), *tables])
    assert len(list(Path(routed_path).glob("route=*"))) == len(lines)
    assert (Path(routed_path) / "route=rejects").is_dir()
    await_all(
        append_stream(
            read_route_stream(spark, routed_path, "a", "Click"),
            sink,
            checkpoint.of("follow"),
        )
    )
    assert to_multiset(sink.read()) == Counter([lines[2]])
