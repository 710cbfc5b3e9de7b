"""Queries that validate, decode, route and replicate a multi-table log of JSON CDC events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.click_app import CLICK_SCHEMA
from clickwake.jobs.replication import start_replication
from clickwake.jobs.settings import Settings
from clickwake.operators.decoding import decode_events, add_database_to_images
from clickwake.operators.events import compact_events, to_changelog
from clickwake.operators.screening import (
    FailFastSink,
    filter_rejected,
    quarantine_invalid_rows,
)
from clickwake.plans.reuse import materialized
from clickwake.queries.shop import CLICK_KEY, ShopDataset, no_duplicate_keys_sql
from clickwake.queries.workspace import Workspace
from clickwake.streaming.joining import CdcTable, maintain_owner_counts_join
from clickwake.streaming.progress import await_all
from clickwake.streaming.routing import route_tables, read_routed_lines

DATABASE, TABLE = "test", "click"
CLICKS = CdcTable(DATABASE, TABLE, CLICK_SCHEMA, CLICK_KEY)
WISHES = CdcTable(
    DATABASE, "wish_list", "wish_id BIGINT, owner STRING, amount BIGINT", ["wish_id"]
)

_VALIDATED_LINES_SQL = """
WITH documents AS (SELECT line_no, payload, CASE WHEN json_valid(payload) THEN payload END AS doc FROM cdc_lines),
lines AS (
    SELECT *,
           if(json_type(doc, '$.source.db') = 'VARCHAR', doc ->> '$.source.db', NULL) AS src_db,
           if(json_type(doc, '$.source.table') = 'VARCHAR', doc ->> '$.source.table', NULL) AS src_table,
           doc ->> '$.op' AS op,
           if(json_type(doc, '$.seq') IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> '$.seq' AS BIGINT), NULL) AS seq
    FROM documents),
images AS (
    SELECT line_no, writes, coalesce(json_type(image) = 'OBJECT', false) AS is_object,
           if(json_type(image, '$.record_id') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(image ->> '$.record_id' AS BIGINT), NULL) AS record_id,
           image ->> '$.user_name' AS user_name, image ->> '$.url' AS url,
           coalesce(json_type(image, '$.user_name'), 'NULL') IN ('NULL', 'VARCHAR')
           AND coalesce(json_type(image, '$.url'), 'NULL') IN ('NULL', 'VARCHAR') AS is_text
    FROM (SELECT line_no, false AS writes, doc -> '$.before' AS image FROM lines WHERE op IN ('u', 'd')
          UNION ALL SELECT line_no, true, doc -> '$.after' FROM lines WHERE op IN ('c', 'r', 'u'))),
checked AS (
    SELECT *,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN src_db IS NULL OR src_table IS NULL THEN 'no_source'
                WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
                WHEN seq IS NULL THEN 'bad_seq'
                WHEN line_no IN (SELECT line_no FROM images WHERE NOT is_object) THEN 'no_image'
                WHEN line_no IN (SELECT line_no FROM images WHERE record_id IS NULL) THEN 'bad_key'
                WHEN line_no IN (SELECT line_no FROM images WHERE NOT is_text) THEN 'bad_value' END AS reason
    FROM lines),
steps AS (SELECT * FROM checked JOIN images USING (line_no) WHERE reason IS NULL AND src_table = 'click')
"""
INVALID_LINES_SQL = f"""{_VALIDATED_LINES_SQL}
SELECT line_no, reason, payload FROM checked
WHERE reason IN ('bad_json', 'no_source') OR reason IS NOT NULL AND src_db = '{DATABASE}' AND src_table = '{TABLE}'
"""
DECODED_CHANGES_SQL = f"""{_VALIDATED_LINES_SQL}
SELECT line_no, CASE WHEN op = 'u' THEN if(writes, '+U', '-U') ELSE if(writes, '+I', '-D') END AS op,
       seq, record_id, user_name, url
FROM steps WHERE src_db = '{DATABASE}'
"""
MERGED_SHARDS_SQL = f"""{_VALIDATED_LINES_SQL}
SELECT src_db, record_id, user_name, url FROM steps
QUALIFY row_number() OVER (PARTITION BY src_db, record_id ORDER BY seq DESC, line_no DESC, writes DESC) = 1 AND writes
"""
REPLICATED_ROWS_SQL = f"SELECT record_id, user_name, url FROM ({MERGED_SHARDS_SQL}) WHERE src_db = '{DATABASE}'"
ROUTED_LINES_SQL = f"""{_VALIDATED_LINES_SQL}
SELECT line_no, if(l.src_table IS NULL, NULL, l.src_db) AS src_db,
       if(l.src_db IS NULL, NULL, l.src_table) AS src_table, payload
FROM lines l
"""


def _json_cast_sql(json_expr: str, data_type: str) -> str:
    json_types = "('VARCHAR')" if data_type == "STRING" else "('BIGINT', 'UBIGINT')"
    return f"if(json_type({json_expr}) IN {json_types}, TRY_CAST(({json_expr}) ->> '$' AS {data_type}), NULL)"


def _cdc_views_sql(
    lines_table: str, table: CdcTable, position_expr: str, is_valid_expr: str
) -> str:
    """Build a table's `final_rows` and `unusable` CTEs. `position_expr` derives a list of integers from `doc`."""
    column_types, [key] = dict(map(str.split, table.columns.split(","))), table.key
    column_exprs = (
        f"""{_json_cast_sql(f"image -> '{name}'", data_type)} AS {name}"""
        for name, data_type in column_types.items()
    )
    type_checks = (
        f"({name} IS NOT NULL OR coalesce(json_type(image -> '{name}'), 'NULL') = 'NULL')"
        for name in column_types
    )
    return f"""
    WITH named AS (
        SELECT *, {_json_cast_sql("doc -> '$.source.db'", "STRING")} AS db,
               {_json_cast_sql("doc -> '$.source.table'", "STRING")} AS table_name,
               if(db || table_name IS NOT NULL AND {no_duplicate_keys_sql("doc", "source")}
                  AND {no_duplicate_keys_sql("doc -> 'source'", "db", "table")},
                  db = '{table.database}' AND table_name = '{table.name}', NULL) AS is_ours
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {lines_table})),
    events AS (
        SELECT line_no, doc, doc ->> 'op' AS op, {position_expr} AS place FROM named
        WHERE is_ours AND {no_duplicate_keys_sql("doc", "op")} AND {is_valid_expr} AND list_count(place) = len(place)),
    images AS (
        SELECT *, false AS writes, doc -> 'before' AS image, {no_duplicate_keys_sql("doc", "before")} AS is_single
        FROM events WHERE op IN ('u', 'd')
        UNION ALL
        SELECT *, true, doc -> 'after', {no_duplicate_keys_sql("doc", "after")} FROM events WHERE op IN ('c', 'r', 'u')),
    steps AS (
        SELECT line_no, place, writes, {", ".join(column_exprs)} FROM images
        QUALIFY bool_and({key} IS NOT NULL AND is_single AND {no_duplicate_keys_sql("image", *column_types)}
                         AND {" AND ".join(type_checks)}) OVER (PARTITION BY line_no)),
    final_rows AS (
        SELECT {", ".join(column_types)} FROM steps
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY place DESC, line_no DESC, writes DESC) = 1 AND writes),
    unusable AS (SELECT line_no, payload FROM named ANTI JOIN steps USING (line_no) WHERE is_ours IS NOT FALSE)
    """


_BINLOG_POSITION_SQL = rf"""[
    TRY_CAST(regexp_extract({_json_cast_sql("doc -> '$.source.file'", "STRING")}, '\.([0-9]{{1,18}})$', 1) AS BIGINT),
    {_json_cast_sql("doc -> '$.source.pos'", "BIGINT")}, {_json_cast_sql("doc -> '$.source.row'", "BIGINT")},
    if((doc ->> 'op') = 'r', 0, 1)]"""
_BINLOG_ORDERING = _BINLOG_POSITION_SQL, no_duplicate_keys_sql(
    "doc -> 'source'", "file", "pos", "row"
)
_SEQ_ORDERING = (
    f"""[{_json_cast_sql("doc -> 'seq'", "BIGINT")}]""",
    no_duplicate_keys_sql("doc", "seq"),
)
_BINLOG_SQL = _cdc_views_sql("binlog_lines", CLICKS, *_BINLOG_ORDERING)
_CLICKS_SQL, _WISHES_SQL = (
    _cdc_views_sql("cdc_lines", table, *_SEQ_ORDERING) for table in (CLICKS, WISHES)
)
BINLOG_ROWS_SQL = f"{_BINLOG_SQL} SELECT * FROM final_rows"
INVALID_BINLOG_LINES_SQL = f"{_BINLOG_SQL} SELECT * FROM unusable"
INVALID_CLICKS_AND_WISHES_SQL = f"({_CLICKS_SQL} SELECT * FROM unusable) UNION ({_WISHES_SQL} SELECT * FROM unusable)"
WISHES_WITH_COUNTS_SQL = f"""
SELECT wish_id, owner, amount, count(url) AS url_count
FROM ({_WISHES_SQL} SELECT * FROM final_rows) LEFT JOIN ({_CLICKS_SQL} SELECT * FROM final_rows) ON owner = user_name
GROUP BY ALL
"""


def _read_cdc_events(shop: ShopDataset, database: str | None) -> DataFrame:
    return decode_events(
        shop.read("cdc_lines"), CLICK_SCHEMA, CLICK_KEY, TABLE, database
    )


def bad_lines(spark: SparkSession, sf_dir: str, fail: bool = False) -> DataFrame:
    """Quarantine invalid lines that could belong to the click table, or raise on the first if `fail` is set."""
    rejected_df = filter_rejected(
        _read_cdc_events(ShopDataset(spark, sf_dir), DATABASE)
    ).select("line_no", "_reason", "payload")
    if fail:
        FailFastSink().append(rejected_df)
    quarantine = Workspace(spark).quarantine()
    quarantine.append(rejected_df)
    return quarantine.read().withColumnRenamed("_reason", "reason")


def decode_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the click table's CDC lines into changelog rows."""
    events_df = materialized(
        _read_cdc_events(ShopDataset(spark, sf_dir), DATABASE), "events"
    )
    return to_changelog(
        quarantine_invalid_rows(events_df, Workspace(spark).quarantine()), "line_no"
    )


def _replicate_and_read(spark: SparkSession, feed_settings: Settings) -> DataFrame:
    workspace = Workspace(spark)
    replica = workspace.table("click_copy", CLICK_SCHEMA, CLICK_KEY)
    log_settings = {
        **feed_settings,
        "database": DATABASE,
        "table": TABLE,
        "tie": "line_no",
    }
    settings = {
        "columns": CLICK_SCHEMA,
        "key": CLICK_KEY,
        "log": log_settings,
        "target": workspace.table_settings(replica.name),
    }
    await_all(start_replication(spark, settings | workspace.job_settings()))
    return replica.read()


def replicate_from_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate the click table from the raw CDC log, which starts with the table's initial snapshot."""
    return _replicate_and_read(spark, ShopDataset(spark, sf_dir).feed("cdc_lines"))


def replicate_from_binlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate the click table from a binlog reader's output, ordered by binlog file, offset and row."""
    return _replicate_and_read(
        spark, {**ShopDataset(spark, sf_dir).feed("binlog_lines"), "position": "binlog"}
    )


def join_wishes_to_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a view that joins each wish to its owner's current URL count as both tables change."""
    workspace = Workspace(spark)
    lines_df = ShopDataset(spark, sf_dir).stream("cdc_lines")
    view = workspace.table(
        "wish_view", f"{WISHES.columns}, url_count BIGINT", WISHES.key
    )
    job = maintain_owner_counts_join(
        lines_df,
        CLICKS,
        WISHES,
        "owner",
        view,
        workspace.quarantine(),
        workspace.progress(),
        "line_no",
    )
    await_all(job)
    return view.read()


def merge_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the click tables of all databases into one replica, keyed by database and id."""
    workspace = Workspace(spark)
    replica = workspace.table(
        "all_clicks", f"src_db STRING, {CLICK_SCHEMA}", [*CLICK_KEY, "src_db"]
    )
    events_df = quarantine_invalid_rows(
        materialized(_read_cdc_events(ShopDataset(spark, sf_dir), None), "events"),
        workspace.quarantine(),
    )
    replica.merge(
        compact_events(add_database_to_images(events_df), replica.key, tie="line_no")
    )
    return replica.read()


def route_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the log into one directory per source table plus one for rejected lines, and read them back."""
    workspace = Workspace(spark)
    await_all(
        route_tables(
            ShopDataset(spark, sf_dir).stream("cdc_lines"),
            workspace.path("tables"),
            workspace.progress(),
        )
    )
    return read_routed_lines(spark, workspace.path("tables"))
