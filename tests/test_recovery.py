"""Streaming jobs produce the same result when split into micro-batches and restarted after injected write failures."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickwake.jobs.click_app import CLICK_SCHEMA
from clickwake.operators.changelog import validate_changes
from clickwake.operators.counts import count_urls
from clickwake.operators.decoding import decode_events
from clickwake.operators.visits import VISIT_SCHEMA, VISIT_KEY
from clickwake.queries import (
    changelogs,
    click_counts,
    click_stream,
    replicas,
    shared_log,
    table_log,
)
from clickwake.queries.shop import BINLOG_VIEWS_SQL, CLICK_KEY, ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.session import BATCH_BYTES_CONF_KEY
from clickwake.sources.files import stream_files
from clickwake.storage import Folder
from clickwake.streaming import counting, ingest, printing
from clickwake.streaming.counting import COUNT_COLUMNS, NET_COUNT_COLUMNS
from clickwake.streaming.handoff import append_changes
from clickwake.streaming.progress import await_all
from clickwake.streaming.replication import (
    replicate,
    replicate_inserts,
    replicate_keyless,
)
from clickwake.streaming.visits import keep_visits
from clickwake.tables import Batch, Journal, Outbox, journal
from tests import awkward_shop
from tests.awkward_shop import FILES_PER_TABLE
from tests.support import assert_equals_sql, to_multiset, write_stream_file
from tests.test_queries import EXPECTED_SQL


class InjectedFailure(Exception):
    """A failure that the test makes up."""


class OneFilePerTriggerDataset(ShopDataset):
    def feed(self, table):
        return {**super().feed(table), "options": {"maxFilesPerTrigger": 1}}


JOBS = {}


def register_job(expected_sql):
    """Register a job's start function along with the SQL for its expected result.

    The start function returns the streaming query (or queries) and a callable that reads the result.
    """

    def decorator(start_job):
        JOBS[start_job] = expected_sql
        return start_job

    return decorator


def start_click_job(job, shop, workspace, schema, key):
    target = workspace.result_table(schema, key)
    return job(shop.clicks(streaming=True), target, workspace.progress()), target.read


@register_job(click_counts.STREAMED_COUNTS_SQL)
def counts(shop, workspace):
    return start_click_job(
        counting.keep_counts, shop, workspace, COUNT_COLUMNS, ["user_name"]
    )


@register_job(click_counts.STREAMED_COUNTS_SQL)
def changelog_of_counts(shop, workspace):
    changelog = workspace.result_table(f"op STRING, seq BIGINT, {COUNT_COLUMNS}")
    query = append_changes(
        count_urls(shop.clicks(streaming=True)),
        ["user_name"],
        changelog,
        workspace.progress(),
    )

    def replay_changelog():
        added_df, retracted_df = (
            changelog.read().where(f"op LIKE '{sign}_'").drop("op", "seq")
            for sign in "+-"
        )
        assert retracted_df.exceptAll(added_df).isEmpty()
        return added_df.exceptAll(retracted_df)

    return query, replay_changelog


@register_job(click_counts.HOURLY_COUNTS_SQL)
def hourly_counts(shop, workspace):
    schema = f"hour_start TIMESTAMP_NTZ, {COUNT_COLUMNS}"
    return start_click_job(
        counting.keep_hourly_counts,
        shop,
        workspace,
        schema,
        ["hour_start", "user_name"],
    )


@register_job(click_counts.TOP_USERS_SQL)
def top_users(shop, workspace):
    return start_click_job(
        counting.keep_top_users,
        shop,
        workspace,
        f"place INT, {COUNT_COLUMNS}",
        ["place"],
    )


@register_job(click_counts.COUNT_HISTOGRAM_SQL)
def histogram(shop, workspace):
    return start_click_job(
        counting.keep_count_histogram,
        shop,
        workspace,
        "url_count BIGINT, user_count BIGINT",
        ["url_count"],
    )


@register_job(
    f"SELECT *, CAST(last_at AS DATE) AS last_day FROM ({click_counts.VISITS_SQL})"
)
def visits(shop, workspace):
    return start_click_job(keep_visits, shop, workspace, VISIT_SCHEMA, VISIT_KEY)


@register_job(click_counts.COMBINED_COUNTS_SQL)
def counts_from_stored(shop, workspace):
    target = workspace.result_table(COUNT_COLUMNS, ["user_name"])
    stored_df = shop.read("click_records")
    clicks_df = shop.clicks(streaming=True)
    return (
        counting.maintain_url_counts(
            clicks_df, target, workspace.quarantine(), workspace.progress(), stored_df
        ),
        target.read,
    )


@register_job(f"SELECT arrival_no AS seq, line FROM ({click_counts.COUNT_LINES_SQL})")
def printed_counts(shop, workspace):
    log = workspace.text_log()
    return (
        printing.print_running_counts(
            shop.clicks(streaming=True), log, workspace.progress()
        ),
        log.read,
    )


@register_job(click_stream.APPENDED_CLICKS_SQL)
def appended_clicks(shop, workspace):
    target = workspace.result_table(CLICK_SCHEMA)
    clicks_df = shop.stream("click_events").select("id", "username", "url")
    return ingest.insert_stream(clicks_df, target, workspace.progress()), target.read


@register_job(click_stream.DEDUPLICATED_CLICKS_SQL)
def first_deliveries(shop, workspace):
    target = workspace.result_table(f"arrival_no BIGINT, run_id BIGINT, {CLICK_SCHEMA}")
    clicks_df = (
        shop.stream("click_events")
        .select("arrival_no", "run_id", "id", "username", "url")
        .toDF(*target.columns)
    )
    return (
        ingest.append_deduplicated(
            clicks_df,
            target,
            ["run_id", "record_id"],
            "arrival_no",
            workspace.progress(),
        ),
        target.read,
    )


@register_job(click_stream.LATEST_CLICK_PER_ID_SQL)
def replicated_inserts(shop, workspace):
    target = workspace.result_table(CLICK_SCHEMA, CLICK_KEY)
    inserts_df = shop.clicks(streaming=True).withColumnRenamed("id", "record_id")
    return (
        replicate_inserts(
            inserts_df, "seq", target, workspace.quarantine(), workspace.progress()
        ),
        target.read,
    )


@register_job(changelogs.MESSAGES_SQL)
def messages(shop, workspace):
    target = workspace.result_table(f"is_add BOOLEAN, seq BIGINT, {CLICK_SCHEMA}")
    changes_df = validate_changes(shop.stream("click_changelog"))
    return (
        ingest.append_messages(
            changes_df, target, workspace.quarantine(), workspace.progress()
        ),
        target.read,
    )


@register_job(changelogs.NET_COUNTS_SQL)
def net_counts(shop, workspace):
    target = workspace.result_table(NET_COUNT_COLUMNS, ["user_name"])
    return (
        counting.maintain_net_counts(
            shop.stream("click_changelog"), target, workspace.progress()
        ),
        target.read,
    )


@register_job(replicas.SOURCE_ROWS_SQL)
def replica(shop, workspace):
    target = workspace.result_table(CLICK_SCHEMA, CLICK_KEY)
    return (
        replicate(
            shop.binlog(streaming=True),
            target,
            workspace.quarantine(),
            workspace.progress(),
            shop.snapshot(),
        ),
        target.read,
    )


@register_job(
    f"""{BINLOG_VIEWS_SQL}
    SELECT seq FROM click_binlog JOIN logged USING (seq) WHERE NOT is_valid AND seq > (SELECT seq FROM handoff)"""
)
def quarantined_events(shop, workspace):
    query, _ = replica(shop, workspace)
    return query, lambda: workspace.quarantine().read().select("seq")


@register_job(replicas.FILTERED_SOURCE_ROWS_SQL.replace("'Bob'", "'guest'"))
def filtered_replica(shop, workspace):
    target = workspace.result_table("record_id BIGINT, url STRING", CLICK_KEY)
    events_df = shop.binlog(streaming=True)
    row_filter = F.col("user_name") == "guest"
    return (
        replicate(
            events_df,
            target,
            workspace.quarantine(),
            workspace.progress(),
            shop.snapshot(),
            row_filter,
        ),
        target.read,
    )


@register_job(shared_log.REPLICATED_ROWS_SQL)
def replica_from_lines(shop, workspace):
    target = workspace.result_table(CLICK_SCHEMA, CLICK_KEY)
    events_df = decode_events(
        shop.stream("cdc_lines"), CLICK_SCHEMA, CLICK_KEY, "click", "test"
    )
    return (
        replicate(
            events_df,
            target,
            workspace.quarantine(),
            workspace.progress(),
            tie="line_no",
            cache=True,
        ),
        target.read,
    )


@register_job(replicas.KEYLESS_REPLICA_SQL)
def keyless_replica(shop, workspace):
    target = workspace.result_table(CLICK_SCHEMA, CLICK_KEY)
    changes_df = shop.stream("click_changelog")
    query = replicate_keyless(
        changes_df,
        target,
        workspace.quarantine(),
        workspace.progress(),
        lambda: shop.read("click_records"),
    )
    return query, target.read


@register_job(replicas.SOURCE_COUNTS_SQL)
def table_counts(shop, workspace):
    target = workspace.result_table(NET_COUNT_COLUMNS, ["user_name"])
    events_df = shop.binlog(streaming=True)
    query = counting.maintain_table_counts(
        events_df,
        CLICK_KEY,
        target,
        workspace.quarantine(),
        workspace.progress(),
        shop.snapshot(),
    )
    return query, lambda: target.read().drop("row_count")


@register_job(table_log.PRINTED_TABLE_SQL)
def printed_table(shop, workspace):
    log = workspace.text_log()
    events_df = shop.binlog(streaming=True)
    return (
        printing.print_table(
            events_df,
            log,
            workspace.quarantine(),
            workspace.progress(),
            shop.snapshot(),
        ),
        log.read,
    )


@register_job(table_log.CHANGE_RATES_SQL)
def change_rates(shop, workspace):
    schema = "hour_start TIMESTAMP_NTZ, inserts BIGINT, updates BIGINT, deletes BIGINT, invalid BIGINT"
    target = workspace.result_table(schema, ["hour_start"])
    return (
        counting.maintain_change_rates(
            shop.binlog(streaming=True), target, workspace.progress()
        ),
        target.read,
    )


@pytest.fixture
def outages(monkeypatch):
    """Fail each table's first write after it commits, and its second write both before and after it commits."""
    original_commit = Journal._commit
    attempts = Counter()
    injected_failures = []

    def flaky_commit(self, *args):
        attempts[self.path] += 1
        if attempts[self.path] != 2:
            original_commit(self, *args)
        if attempts[self.path] <= 3:
            injected_failures.append(self.path)
            raise InjectedFailure

    monkeypatch.setattr(Journal, "_commit", flaky_commit)
    monkeypatch.setattr(journal, "MAX_OPEN_PARTS", 2)
    return injected_failures


def retry_until_success(injected_failures, run):
    """Run again after each made-up failure, until a run succeeds."""
    while True:
        previous_failure_count = len(injected_failures)
        try:
            return run()
        except (InjectedFailure, StreamingQueryException):
            if len(injected_failures) == previous_failure_count:
                raise


@pytest.mark.parametrize("start", JOBS)
def test_job_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, as_if_large, outages, start
):
    shop = OneFilePerTriggerDataset(spark, awkward_dir)
    workspace = Workspace(spark)

    def run_job():
        queries, read_result = start(shop, workspace)
        await_all(*queries if isinstance(queries, list) else [queries])
        return read_result()

    assert_equals_sql(retry_until_success(outages, run_job), awkward_dir, JOBS[start])
    assert len(outages) >= 3
    assert Folder(spark, f"{workspace.progress().path}/commits").has(
        str(FILES_PER_TABLE - 1)
    )


@pytest.mark.parametrize(
    "query",
    [
        click_counts.print_live_counts,
        click_counts.follow_count_changes,
        click_stream.ingest_each_click_once,
        shared_log.replicate_from_binlog,
        shared_log.join_wishes_to_counts,
    ],
)
def test_query_recovers_with_bounded_batches_and_unordered_input(
    spark, tmp_path, configure, workspace, outages, query
):
    shuffled_tables = {
        name: random.Random(1).sample(rows, len(rows))
        for name, rows in awkward_shop.tables().items()
    }
    data_dir = awkward_shop.write(tmp_path / "tables", shuffled_tables)
    configure(
        BATCH_BYTES_CONF_KEY,
        Folder(spark, f"{data_dir}/click_events.parquet").size() // 4,
    )
    assert_equals_sql(
        retry_until_success(outages, lambda: query(spark, data_dir)),
        data_dir,
        EXPECTED_SQL[query],
    )
    assert len(outages) >= 3
    assert list(Path(workspace.progress().path).rglob("commits/2"))


def test_order_dependent_jobs_fail_on_out_of_order_input(spark, tmp_path):
    workspace = Workspace(spark)
    schema = "seq BIGINT, user_name STRING, url STRING"
    target = workspace.result_table(schema)
    log = workspace.text_log()
    write_stream_file(tmp_path, [(9, "Bob", "./start")], schema)
    clicks_df = stream_files(spark, str(tmp_path), schema)
    jobs = [
        lambda: ingest.append_deduplicated(
            clicks_df, target, ["url"], "seq", workspace.progress().of("store")
        ),
        lambda: printing.print_running_counts(
            clicks_df, log, workspace.progress().of("print")
        ),
    ]
    await_all(*(start_job() for start_job in jobs))
    write_stream_file(tmp_path, [(1, "Bob", "./basket")], schema)
    for start_job in jobs:
        with pytest.raises(StreamingQueryException, match="seq 1 arrived after 9"):
            await_all(start_job())
    assert target.read().count() == log.read().count() == 1


def test_outbox_completes_partially_published_batch(spark, tmp_path, monkeypatch):
    outbox = Outbox(spark, str(tmp_path), "id BIGINT")
    df = spark.range(0, 9, 1, 3)
    original_move_into = Folder.move_into
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "move_into",
            lambda source, target, _: original_move_into(source, target, "part-00000*"),
        )
        outbox.append(df, Batch("job", 0))
    consumer = Workspace(spark)
    assert consumer.consume(outbox.follow()).count() == 3
    for _ in range(2):
        outbox.append(df, Batch("job", 0))
    assert to_multiset(consumer.consume(outbox.follow())) == to_multiset(df)
