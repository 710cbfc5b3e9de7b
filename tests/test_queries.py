"""Test that each query's rows, column names and types match its reference SQL."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from clickwake.operators.changelog import materialize
from clickwake.operators.screening import RejectedRowsError
from clickwake.queries import (
    changelogs,
    click_counts,
    click_insights,
    click_stream,
    replicas,
    shared_log,
    stored_clicks,
    table_log,
)
from clickwake.queries.shop import BINLOG_VIEWS_SQL
from clickwake.queries.workspace import Workspace
from clickwake.session import BATCH_BYTES_CONF_KEY
from tests.support import (
    assert_equals_sql,
    to_multiset,
    write_stream_file,
    get_executed_plan,
    run_sql,
)

EXPECTED_SQL = {
    stored_clicks.scan_table: stored_clicks.STORED_CLICKS_SQL,
    stored_clicks.declare_keyed_table: stored_clicks.REPLICA_ROWS_SQL,
    stored_clicks.look_up_table: stored_clicks.STORED_CLICKS_SQL,
    stored_clicks.project_table: stored_clicks.STORED_USERS_AND_URLS_SQL,
    stored_clicks.filter_by_user: stored_clicks.FILTERED_ROWS_SQL,
    stored_clicks.append_clicks: stored_clicks.STORED_AND_STREAMED_SQL,
    stored_clicks.insert_by_position: stored_clicks.IN_RANGE_CLICKS_SQL,
    stored_clicks.write_back_user: stored_clicks.WRITE_BACK_RESULT_SQL,
    stored_clicks.stream_query_result: stored_clicks.FILTERED_USER_NAMES_SQL,
    stored_clicks.insert_by_name: stored_clicks.STAGED_COUNTS_SQL,
    click_stream.replay_with_cancel: click_stream.REPLAYED_CLICKS_SQL,
    click_stream.type_raw_clicks: click_stream.VALID_RECORDS_SQL,
    click_stream.query_stream_view: click_stream.STREAMED_CLICKS_SQL,
    click_stream.query_table_view: click_stream.STREAMED_CLICKS_SQL,
    click_stream.query_unnamed_table: click_stream.STREAMED_USERS_AND_URLS_SQL,
    click_stream.project_stream: click_stream.STREAMED_USERS_AND_URLS_SQL,
    click_stream.ingest_clicks: stored_clicks.STORED_AND_STREAMED_SQL,
    click_stream.ingest_into_new_table: click_stream.APPENDED_CLICKS_SQL,
    click_stream.ingest_each_click_once: click_stream.DEDUPLICATED_CLICKS_SQL,
    click_stream.ingest_and_replicate: click_stream.LATEST_CLICK_PER_ID_SQL,
    click_stream.print_click_stream: click_stream.CLICK_LINES_SQL,
    click_stream.fan_out: click_stream.BOTH_SINKS_SQL,
    click_stream.run_click_app: click_stream.CLICK_APP_REPORT_SQL,
    click_counts.stored_counts: click_counts.STORED_COUNTS_SQL,
    click_counts.backfill_count_changes: click_counts.COUNT_CHANGES_SQL,
    click_counts.live_counts: click_counts.STREAMED_COUNTS_SQL,
    click_counts.live_hourly_counts: click_counts.HOURLY_COUNTS_SQL,
    click_counts.live_top_users: click_counts.TOP_USERS_SQL,
    click_counts.live_count_histogram: click_counts.COUNT_HISTOGRAM_SQL,
    click_counts.live_visits: click_counts.VISITS_SQL,
    click_counts.stored_then_live_counts: click_counts.COMBINED_COUNTS_SQL,
    click_counts.print_live_counts: click_counts.COUNT_LINES_SQL,
    click_counts.follow_count_changes: click_counts.REPLAYED_COUNTS_SQL,
    click_insights.broken_ids: click_insights.INVALID_IDS_SQL,
    click_insights.lost_clicks: click_insights.MISSING_ID_RANGES_SQL,
    changelogs.project_changes: changelogs.PROJECTED_CHANGES_SQL,
    changelogs.encode_as_messages: changelogs.MESSAGES_SQL,
    changelogs.print_changelog: changelogs.CHANGE_LINES_SQL,
    changelogs.last_rows: changelogs.LATEST_ROWS_SQL,
    changelogs.newest_live_rows: changelogs.LATEST_LIVE_ROWS_SQL,
    changelogs.rebuild_table: changelogs.ALL_LIVE_ROWS_SQL,
    changelogs.live_net_counts: changelogs.NET_COUNTS_SQL,
    changelogs.count_changes: changelogs.NET_COUNT_CHANGES_SQL,
    replicas.replicate_table: replicas.SOURCE_ROWS_SQL,
    replicas.replicate_onto_stale_copy: replicas.RESNAPSHOTTED_REPLICA_SQL,
    replicas.replicate_keyless_table: replicas.KEYLESS_REPLICA_SQL,
    replicas.replicate_one_user: replicas.FILTERED_SOURCE_ROWS_SQL,
    replicas.live_source_counts: replicas.SOURCE_COUNTS_SQL,
    replicas.copy_table: replicas.OVERWRITTEN_REPLICA_SQL,
    replicas.catch_up_copy: replicas.CAUGHT_UP_REPLICA_SQL,
    replicas.repair_copy: replicas.REPAIRS_SQL,
    replicas.reconcile_copy: replicas.MISMATCHES_SQL,
    replicas.check_copy_by_ranges: replicas.RANGE_COMPARISON_SQL,
    table_log.snapshot_as_inserts: table_log.SNAPSHOT_INSERTS_SQL,
    table_log.whole_changelog: table_log.FULL_CHANGELOG_SQL,
    table_log.print_snapshot_and_log: table_log.PRINTED_TABLE_SQL,
    table_log.compact_log: table_log.COMPACTED_LOG_SQL,
    table_log.row_history: table_log.HISTORY_SQL,
    table_log.copy_with_deleted_rows: table_log.SOFT_DELETE_ROWS_SQL,
    table_log.restore_table: table_log.RESTORED_ROWS_SQL,
    table_log.rewind_table: table_log.ROLLED_BACK_ROWS_SQL,
    table_log.normalize_log: table_log.NORMALIZED_CHANGES_SQL,
    table_log.audit_log: table_log.AUDIT_FINDINGS_SQL,
    table_log.id_lineage: table_log.KEY_CHANGE_CHAINS_SQL,
    table_log.live_change_rates: table_log.CHANGE_RATES_SQL,
    shared_log.bad_lines: shared_log.INVALID_LINES_SQL,
    shared_log.decode_changes: shared_log.DECODED_CHANGES_SQL,
    shared_log.replicate_from_lines: shared_log.REPLICATED_ROWS_SQL,
    shared_log.replicate_from_binlog: shared_log.BINLOG_ROWS_SQL,
    shared_log.join_wishes_to_counts: shared_log.WISHES_WITH_COUNTS_SQL,
    shared_log.merge_shards: shared_log.MERGED_SHARDS_SQL,
    shared_log.route_lines: shared_log.ROUTED_LINES_SQL,
}
DATABASE_QUERIES = [
    stored_clicks.scan_table,
    stored_clicks.filter_by_user,
    stored_clicks.append_clicks,
    stored_clicks.insert_by_position,
    stored_clicks.write_back_user,
    click_stream.ingest_clicks,
    click_stream.ingest_each_click_once,
    click_stream.run_click_app,
    click_counts.stored_then_live_counts,
    replicas.replicate_table,
    replicas.replicate_onto_stale_copy,
    replicas.copy_table,
    replicas.catch_up_copy,
    replicas.replicate_keyless_table,
    shared_log.replicate_from_binlog,
    shared_log.join_wishes_to_counts,
    shared_log.merge_shards,
]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
]
# SinglePartition is allowed for these queries: the single task receives only one or ten rows per partition.
GLOBAL_AGGREGATE_QUERIES = [click_counts.live_top_users, click_counts.live_visits]

INVALID_EVENTS_SQL = f"""{BINLOG_VIEWS_SQL}
SELECT seq, if(op IN ('c', 'r', 'u', 'd'), 'bad_key', 'bad_op') AS _reason FROM click_binlog
WHERE seq IN (SELECT seq FROM logged WHERE NOT is_valid)"""
POST_SNAPSHOT_INVALID_EVENTS_SQL = (
    f"{INVALID_EVENTS_SQL} AND seq > (SELECT seq FROM handoff)"
)
INVALID_OP_CHANGES_SQL = """
SELECT seq, url, 'bad_op' AS _reason FROM click_changelog WHERE op NOT IN ('+I', '+U', '-U', '-D')"""
INVALID_OP_OR_KEY_CHANGES_SQL = f"""{INVALID_OP_CHANGES_SQL} UNION ALL
SELECT seq, url, 'bad_key' FROM click_changelog WHERE op IN ('+I', '+U', '-U', '-D') AND record_id IS NULL"""
QUARANTINED_LINES_SQL = (
    f"SELECT line_no, payload, reason AS _reason FROM ({shared_log.INVALID_LINES_SQL})"
)
EXPECTED_QUARANTINE_SQL = {
    stored_clicks.insert_by_position: """
        SELECT id AS record_id, url, 'out_of_range' AS _reason FROM click_events
        WHERE id NOT BETWEEN -2147483648 AND 2147483647""",
    click_stream.type_raw_clicks: f"""
        SELECT line_no, payload,
               if(json_valid(payload) AND trim(payload, ' \t\r\n') ^@ '{{', 'bad_value', 'bad_json') AS _reason
        FROM click_lines WHERE line_no NOT IN (SELECT line_no FROM ({click_stream.VALID_RECORDS_SQL}))""",
    click_stream.ingest_and_replicate: """
        SELECT arrival_no AS seq, 'bad_key' AS _reason FROM click_events WHERE id IS NULL""",
    click_counts.stored_then_live_counts: """
        SELECT url, 'bad_key' AS _reason FROM click_records WHERE user_name IS NULL
        UNION ALL SELECT url, 'bad_key' FROM click_events WHERE username IS NULL""",
    changelogs.encode_as_messages: INVALID_OP_CHANGES_SQL,
    changelogs.rebuild_table: INVALID_OP_CHANGES_SQL,
    changelogs.last_rows: INVALID_OP_OR_KEY_CHANGES_SQL,
    changelogs.newest_live_rows: INVALID_OP_OR_KEY_CHANGES_SQL,
    replicas.replicate_keyless_table: f"""{INVALID_OP_OR_KEY_CHANGES_SQL}
        UNION ALL SELECT NULL, url, 'bad_key' FROM click_records WHERE record_id IS NULL""",
    replicas.replicate_table: POST_SNAPSHOT_INVALID_EVENTS_SQL,
    replicas.replicate_onto_stale_copy: POST_SNAPSHOT_INVALID_EVENTS_SQL,
    replicas.replicate_one_user: POST_SNAPSHOT_INVALID_EVENTS_SQL,
    replicas.live_source_counts: POST_SNAPSHOT_INVALID_EVENTS_SQL,
    replicas.catch_up_copy: INVALID_EVENTS_SQL,
    table_log.print_snapshot_and_log: POST_SNAPSHOT_INVALID_EVENTS_SQL,
    table_log.whole_changelog: INVALID_EVENTS_SQL,
    table_log.compact_log: INVALID_EVENTS_SQL,
    table_log.row_history: INVALID_EVENTS_SQL,
    table_log.copy_with_deleted_rows: INVALID_EVENTS_SQL,
    shared_log.bad_lines: QUARANTINED_LINES_SQL,
    shared_log.decode_changes: QUARANTINED_LINES_SQL,
    shared_log.replicate_from_lines: QUARANTINED_LINES_SQL,
    shared_log.merge_shards: QUARANTINED_LINES_SQL.replace("AND src_db = 'test'", ""),
    shared_log.replicate_from_binlog: shared_log.INVALID_BINLOG_LINES_SQL,
    shared_log.join_wishes_to_counts: shared_log.INVALID_CLICKS_AND_WISHES_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql_and_quarantines_invalid_rows(
    spark, data_dir, workspace, written_plans, query
):
    result_df = query(spark, data_dir)
    plans = "\n".join([*written_plans, get_executed_plan(result_df)])
    allowed_operators = (
        {"SinglePartition"} if query in GLOBAL_AGGREGATE_QUERIES else set()
    )
    assert {name for name in UNSCALABLE_OPERATORS if name in plans} <= allowed_operators
    assert_equals_sql(result_df, data_dir, EXPECTED_SQL[query])
    assert spark.streams.active == []

    quarantine = workspace.quarantine()
    invalid_rows = run_sql(
        data_dir, EXPECTED_QUARANTINE_SQL.get(query, "SELECT 1 LIMIT 0")
    )
    if invalid_rows.num_rows:
        assert to_multiset(
            quarantine.read().select(invalid_rows.column_names)
        ) == to_multiset(invalid_rows)
    else:
        assert not quarantine.parts() or quarantine.read().isEmpty()


@pytest.mark.parametrize(
    "query, lines, table, key, text",
    [
        (shared_log.replicate_from_binlog, "binlog_lines", "click", "record_id", "url"),
        (shared_log.join_wishes_to_counts, "cdc_lines", "click", "record_id", "url"),
        (
            shared_log.join_wishes_to_counts,
            "cdc_lines",
            "wish_list",
            "wish_id",
            "owner",
        ),
    ],
)
def test_each_invalid_line_is_quarantined_once_with_reason(
    spark, tmp_path, workspace, query, lines, table, key, text
):
    # A valid synthetic event, plus one malformed variant per rejection reason.
    source = {"db": "test", "table": table, "file": "log.7", "pos": 4, "row": 0}
    valid_event = {"op": "c", "seq": 1, "source": source, "after": {key: 1}}
    invalid_events = {
        "bad_json": [valid_event],
        "no_source": valid_event | {"source": None},
        "bad_op": valid_event | {"op": "x"},
        "bad_seq": valid_event | {"seq": "1", "source": source | {"file": "log"}},
        "no_image": valid_event | {"after": None},
        "bad_key": valid_event | {"after": {}},
        "bad_value": valid_event | {"after": {key: 1, text: 5}},
    }
    payloads = map(json.dumps, [*invalid_events.values(), valid_event])
    write_stream_file(
        tmp_path / f"{lines}.parquet",
        enumerate(payloads),
        "line_no BIGINT, payload STRING",
    )
    query(spark, str(tmp_path))
    assert to_multiset(
        workspace.quarantine().read().select("line_no", "_reason")
    ) == Counter(enumerate(invalid_events))


def test_insert_by_name_writes_to_database(session_with_database, awkward_dir):
    counts_df = stored_clicks.insert_by_name(session_with_database, awkward_dir)
    assert_equals_sql(counts_df, awkward_dir, stored_clicks.STAGED_COUNTS_SQL)
    assert "JDBCRelation" in get_executed_plan(
        session_with_database.table(stored_clicks.CLICK_TABLE)
    )


def test_typed_clicks_are_queryable_as_view(spark, awkward_dir):
    click_stream.type_raw_clicks(spark, awkward_dir)
    result_df = Workspace(spark).consume(spark.sql("SELECT * FROM typed_clicks"))
    assert_equals_sql(result_df, awkward_dir, click_stream.VALID_RECORDS_SQL)


def test_compacted_changelog_materializes_to_expected_counts(
    spark, awkward_dir, configure
):
    configure(BATCH_BYTES_CONF_KEY, 1)
    changes_df = click_counts.count_changes_by_batch(spark, awkward_dir)
    assert set(to_multiset(changes_df.select("op"))) == {("+I",), ("-U",), ("+U",)}
    assert_equals_sql(
        materialize(changes_df, ["user_name"]),
        awkward_dir,
        click_counts.STREAMED_COUNTS_SQL,
    )


@pytest.mark.parametrize("query", DATABASE_QUERIES)
def test_query_matches_reference_sql_over_jdbc(
    session_with_database, awkward_dir, query
):
    result_df = query(session_with_database, awkward_dir)
    assert "JDBCRelation" in get_executed_plan(result_df)
    assert_equals_sql(result_df, awkward_dir, EXPECTED_SQL[query])


def test_query_changelog_emits_inserts_with_unique_seq(spark, data_dir):
    changes_df = stored_clicks.stream_query_changes(spark, data_dir)
    rows = changes_df.collect()
    assert changes_df.dtypes == [
        ("op", "string"),
        ("seq", "bigint"),
        ("user_name", "string"),
    ]
    assert {row.op for row in rows} <= {"+I"}
    assert len({row.seq for row in rows} - {None}) == len(rows)
    assert_equals_sql(
        changes_df.select("user_name"), data_dir, stored_clicks.FILTERED_USER_NAMES_SQL
    )


def test_restore_before_log_start_returns_snapshot(spark, awkward_dir):
    restored_df = table_log.restore_table(spark, awkward_dir, datetime(2020, 1, 1))
    assert_equals_sql(
        restored_df, awkward_dir, "SELECT record_id, user_name, url FROM click_snapshot"
    )


def test_invalid_lines_raise_when_fail_is_enabled(spark, awkward_dir, empty_dir):
    with pytest.raises(RejectedRowsError):
        shared_log.bad_lines(spark, awkward_dir, fail=True)
    assert shared_log.bad_lines(spark, empty_dir, fail=True).isEmpty()
