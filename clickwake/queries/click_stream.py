"""Click stream ingestion queries: sources, views, table sinks and text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.click_app import CLICK_SCHEMA, STREAM_VIEW, ClickApp
from clickwake.operators.decoding import decode_records
from clickwake.operators.relational import sql
from clickwake.operators.screening import filter_valid
from clickwake.queries.shop import (
    FILTER_USER,
    CLICK_KEY,
    ShopDataset,
    no_duplicate_keys_sql,
)
from clickwake.queries.stored_clicks import (
    CLICK_TABLE,
    WRITE_BACK_RESULT_SQL,
    create_click_table,
)
from clickwake.queries.workspace import Workspace
from clickwake.session import get_max_batch_bytes
from clickwake.sources.replay import replay_parquet
from clickwake.streaming.handoff import append_and_read_stream
from clickwake.streaming.ingest import (
    append_deduplicated,
    for_each_valid_batch,
    insert_stream,
)
from clickwake.streaming.printing import print_clicks
from clickwake.streaming.progress import await_all
from clickwake.streaming.replication import replicate_inserts

RECORD_COLUMNS = "user STRING, url STRING, id INT"
REPLAYED_COLUMNS = "arrival_no BIGINT, username STRING, url STRING, id BIGINT"

STREAMED_CLICKS_SQL = "SELECT username, url, id FROM click_events"
STREAMED_USERS_AND_URLS_SQL = "SELECT username, url FROM click_events"
REPLAYED_CLICKS_SQL = "SELECT arrival_no, username, url, id FROM click_events"
APPENDED_CLICKS_SQL = (
    "SELECT id AS record_id, username AS user_name, url FROM click_events"
)
VALID_RECORDS_SQL = f"""
WITH objects AS (SELECT line_no, CASE WHEN json_valid(payload) THEN payload END AS doc FROM click_lines)
SELECT line_no, doc ->> '$.user' AS username, doc ->> '$.url' AS url, TRY_CAST(doc ->> '$.id' AS INTEGER) AS id
FROM objects
WHERE json_type(doc) = 'OBJECT' AND {no_duplicate_keys_sql("doc", "user", "url", "id")}
  AND coalesce(json_type(doc, '$.user'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(doc, '$.url'), 'NULL') IN ('NULL', 'VARCHAR')
  AND (coalesce(json_type(doc, '$.id'), 'NULL') = 'NULL'
       OR json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL)
"""
CLICK_LINES_SQL = """
SELECT arrival_no,
       'Event{user=''' || coalesce(username, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', id=' || coalesce(CAST(id AS VARCHAR), 'null') || '}' AS line
FROM click_events
"""
DEDUPLICATED_CLICKS_SQL = """
SELECT arrival_no, run_id, id AS record_id, username AS user_name, url FROM click_events
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY arrival_no) = 1 OR run_id IS NULL OR id IS NULL
"""
LATEST_CLICK_PER_ID_SQL = """
SELECT id AS record_id, username AS user_name, url FROM click_events WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no DESC) = 1
"""
BOTH_SINKS_SQL = """
SELECT username AS user_name, count(*) AS table_rows, count(url) AS table_urls, count(url) AS url_count
FROM click_events GROUP BY username
"""
CLICK_APP_REPORT_SQL = f"""
WITH stored AS (
    SELECT user_name, count(*) AS table_rows, count(url) AS table_urls
    FROM ({WRITE_BACK_RESULT_SQL} UNION ALL SELECT id, username, url FROM click_events) GROUP BY user_name),
counted AS (SELECT username, count(url) AS url_count FROM click_events GROUP BY username)
SELECT user_name, table_rows, table_urls, url_count
FROM stored LEFT JOIN counted ON user_name IS NOT DISTINCT FROM username
"""


def replay_with_cancel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay clicks from a custom data source, cancel the query mid-run, and resume it from its checkpoint."""
    workspace = Workspace(spark)
    source_path = ShopDataset(spark, sf_dir).path("click_events")
    num_readers = spark.sparkContext.defaultParallelism
    checkpoint = workspace.progress(every="0 seconds")
    clicks = replay_parquet(
        spark,
        source_path,
        REPLAYED_COLUMNS,
        workspace.path("cursor"),
        get_max_batch_bytes(spark),
        num_readers,
    )
    writer = clicks.writeStream.format("parquet").option(
        "path", workspace.path("received")
    )

    # Stop the query as soon as tasks start reading, so that the first micro-batch is interrupted.
    initial_query = checkpoint.start(writer)
    status_tracker = spark.sparkContext.statusTracker()
    try:
        while not (
            status_tracker.getJobIdsForGroup(initial_query.runId)
            or initial_query.lastProgress
        ):
            initial_query.awaitTermination(0.02)
    finally:
        initial_query.stop()
    resumed_query = checkpoint.start(writer)
    try:
        resumed_query.processAllAvailable()
    finally:
        resumed_query.stop()
    return spark.read.schema(REPLAYED_COLUMNS).parquet(workspace.path("received"))


def type_raw_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse a stream of JSON lines into the `typed_clicks` view, quarantining lines that don't match the schema."""
    workspace = Workspace(spark)
    records = decode_records(
        ShopDataset(spark, sf_dir).stream("click_lines"), RECORD_COLUMNS
    ).selectExpr(
        "line_no",
        "record.user AS username",
        "record.url",
        "record.id",
        "payload",
        "_reason",
    )
    filter_valid(records).drop("payload").createOrReplaceTempView("typed_clicks")
    result_table = workspace.result_table(spark.table("typed_clicks").schema)
    await_all(
        for_each_valid_batch(
            records,
            result_table.append,
            workspace.quarantine(),
            workspace.progress(),
            cache=True,
        )
    )
    return result_table.read()


def query_stream_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the click stream as a temporary view and query it with SQL."""
    ShopDataset(spark, sf_dir).stream("click_events").createOrReplaceTempView(
        STREAM_VIEW
    )
    return Workspace(spark).consume(
        sql(spark, f"SELECT username, url, id FROM {STREAM_VIEW}")
    )


def query_table_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a projection of the click stream as a temporary view and query it with SQL."""
    ShopDataset(spark, sf_dir).stream("click_events").select(
        "username", "url", "id"
    ).createOrReplaceTempView("click_fields")
    return Workspace(spark).consume(sql(spark, "SELECT * FROM click_fields"))


def query_unnamed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the click stream with SQL without registering a named view."""
    clicks = ShopDataset(spark, sf_dir).stream("click_events")
    return Workspace(spark).consume(
        sql(spark, "SELECT username, url FROM {clicks}", clicks=clicks)
    )


def project_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the user and URL of every streamed click with SQL."""
    ShopDataset(spark, sf_dir).stream("click_events").createOrReplaceTempView(
        STREAM_VIEW
    )
    return Workspace(spark).consume(
        sql(spark, f"SELECT username, url FROM {STREAM_VIEW}")
    )


def ingest_clicks(
    spark: SparkSession, sf_dir: str, flush_rows: int | None = None
) -> DataFrame:
    """Continuously append the click stream to the stored click table, in batches of `flush_rows` rows."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    table = create_click_table(workspace, shop, flush_rows)
    shop.stream("click_events").createOrReplaceTempView(STREAM_VIEW)
    await_all(
        insert_stream(
            sql(spark, f"SELECT id, username, url FROM {STREAM_VIEW}"),
            table,
            workspace.progress(),
        )
    )
    return table.read()


def ingest_into_new_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a new table and continuously append the click stream to it."""
    workspace = Workspace(spark)
    table = workspace.table(CLICK_TABLE, CLICK_SCHEMA)
    clicks = (
        ShopDataset(spark, sf_dir)
        .stream("click_events")
        .select("id", "username", "url")
    )
    await_all(insert_stream(clicks, table, workspace.progress()))
    return table.read()


def ingest_each_click_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and store an at-least-once stream, keeping the first delivery of each click."""
    workspace = Workspace(spark)
    table = workspace.table(
        CLICK_TABLE, f"arrival_no BIGINT, run_id BIGINT, {CLICK_SCHEMA}"
    )
    ordered_clicks = ShopDataset(spark, sf_dir).clicks_in_order(workspace.progress())
    clicks = ordered_clicks.withColumnsRenamed(
        {"seq": "arrival_no", "id": "record_id"}
    ).select(table.columns)
    await_all(
        append_deduplicated(
            clicks, table, ["run_id", "record_id"], "arrival_no", workspace.progress()
        )
    )
    return table.read()


def ingest_and_replicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append clicks to a keyless table and replicate its inserts to a replica keyed by ID."""
    workspace = Workspace(spark)
    replica = workspace.table("click_copy", CLICK_SCHEMA, CLICK_KEY)
    clicks = (
        ShopDataset(spark, sf_dir)
        .clicks(streaming=True)
        .selectExpr("seq", "id AS record_id", "user_name", "url")
    )
    append_query, inserts = append_and_read_stream(
        clicks, workspace.path(CLICK_TABLE), workspace.progress().of("store")
    )
    await_all(append_query)
    await_all(
        replicate_inserts(
            inserts,
            "seq",
            replica,
            workspace.quarantine(),
            workspace.progress().of("replicate"),
        )
    )
    return replica.read()


def print_click_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print every streamed click to a text log."""
    workspace = Workspace(spark)
    log = workspace.text_log()
    await_all(
        print_clicks(
            ShopDataset(spark, sf_dir).clicks(streaming=True), log, workspace.progress()
        )
    )
    return log.read().withColumnRenamed("seq", "arrival_no")


def _run_click_app(
    workspace: Workspace, shop: ShopDataset, **extra_settings: object
) -> DataFrame:
    sinks = {
        "table": workspace.table_settings(CLICK_TABLE),
        "counts": workspace.table_settings("user_counts"),
    }
    app = ClickApp(
        workspace.spark,
        {
            "clicks": shop.feed("click_events"),
            **sinks,
            **workspace.job_settings(),
            **extra_settings,
        },
    )
    await_all(*app.start())
    return app.report()


def fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out one stream to an empty click table and a counts table, and return a report reconciling the two."""
    return _run_click_app(Workspace(spark), ShopDataset(spark, sf_dir))


def run_click_app(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full click application on the stored clicks: the write-back step, then streaming to both sinks."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    create_click_table(workspace, shop)
    return _run_click_app(workspace, shop, write_back=FILTER_USER)
