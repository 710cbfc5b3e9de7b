"""Queries that register, scan, filter and insert into the stored click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwake.jobs.click_app import CLICK_SCHEMA
from clickwake.jobs.maintenance import select_matching_values, write_back
from clickwake.operators.binding import insert
from clickwake.operators.relational import select, sql, where_equal
from clickwake.queries.shop import FILTER_USER, CLICK_KEY, ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.streaming.handoff import to_append_stream, to_changelog_stream
from clickwake.streaming.ingest import insert_stream
from clickwake.streaming.progress import await_all
from clickwake.tables import Table

CLICK_TABLE = "click"

STORED_CLICKS_SQL = "SELECT record_id, user_name, url FROM click_records"
STORED_USERS_AND_URLS_SQL = "SELECT user_name, url FROM click_records"
REPLICA_ROWS_SQL = "SELECT record_id, user_name, url FROM click_replica"
FILTERED_ROWS_SQL = f"{STORED_CLICKS_SQL} WHERE user_name = '{FILTER_USER}'"
FILTERED_USER_NAMES_SQL = f"SELECT user_name FROM ({FILTERED_ROWS_SQL})"
WRITE_BACK_RESULT_SQL = f"{STORED_CLICKS_SQL} UNION ALL SELECT NULL, user_name, NULL FROM ({FILTERED_ROWS_SQL})"
STORED_AND_STREAMED_SQL = (
    f"{STORED_CLICKS_SQL} UNION ALL SELECT id, username, url FROM click_events"
)
IN_RANGE_CLICKS_SQL = """
SELECT CAST(id AS INTEGER) AS record_id, username AS user_name, url
FROM click_events WHERE id IS NULL OR id BETWEEN -2147483648 AND 2147483647
"""
STAGED_COUNTS_SQL = f"""
WITH streamed AS ({STORED_AND_STREAMED_SQL}),
stages AS (
    SELECT 0 AS stage, user_name, url FROM click_records
    UNION ALL SELECT unnest([1, 2]), user_name, url FROM streamed
    UNION ALL SELECT 2, user_name, NULL FROM streamed WHERE user_name = '{FILTER_USER}')
SELECT stage, user_name, count(*) AS row_count, count(url) AS url_count FROM stages GROUP BY ALL
"""


def create_click_table(
    workspace: Workspace, shop: ShopDataset, flush_rows: int | None = None
) -> Table:
    """Create the keyless click table, seed it with the stored clicks and register it by name."""
    table = workspace.table(
        CLICK_TABLE,
        CLICK_SCHEMA,
        starting_as=shop.path("click_records"),
        flush_rows=flush_rows,
    )
    table.declare()
    return table


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a parallel full scan of a registered table using its declared schema."""
    return create_click_table(Workspace(spark), ShopDataset(spark, sf_dir)).read()


def declare_keyed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a table with a schema, primary key and storage backend, and query it by name in SQL."""
    Workspace(spark).table(
        "click_copy",
        CLICK_SCHEMA,
        CLICK_KEY,
        ShopDataset(spark, sf_dir).path("click_replica"),
    ).declare()
    return sql(spark, "SELECT record_id, user_name, url FROM click_copy")


def look_up_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up a registered table by name."""
    create_click_table(Workspace(spark), ShopDataset(spark, sf_dir))
    return spark.table(CLICK_TABLE)


def project_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the user and URL of every stored click."""
    return select(look_up_table(spark, sf_dir), "user_name", "url")


def filter_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the stored clicks by exact user name, regardless of the backend's collation."""
    return where_equal(look_up_table(spark, sf_dir), "user_name", FILTER_USER)


def append_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all click events to the click table in one batch."""
    shop = ShopDataset(spark, sf_dir)
    table = create_click_table(Workspace(spark), shop)
    insert(table, shop.read("click_events").select("id", "username", "url"))
    return table.read()


def insert_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the click events into a table with 32-bit ids, quarantining rows that overflow."""
    workspace = Workspace(spark)
    table = workspace.table(CLICK_TABLE, "record_id INT, user_name STRING, url STRING")
    clicks_df = (
        ShopDataset(spark, sf_dir).read("click_events").select("id", "username", "url")
    )
    insert(table, clicks_df, quarantine=workspace.quarantine())
    return table.read()


def write_back_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the click table for one user's name, and insert the result into the same table."""
    table = create_click_table(Workspace(spark), ShopDataset(spark, sf_dir))
    write_back(table, "user_name", FILTER_USER)
    return table.read()


def insert_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert a stream and then a query result by table name, recording per-user counts at each stage."""
    workspace = Workspace(spark)
    shop = ShopDataset(spark, sf_dir)
    create_click_table(workspace, shop)
    counts_table = workspace.result_table(
        "stage INT, user_name STRING, row_count BIGINT, url_count BIGINT"
    )

    def record_counts(stage: int) -> None:
        select_list = "user_name, count(*) AS row_count, count(url) AS url_count"
        counts_table.append(
            sql(
                spark,
                f"SELECT {stage} AS stage, {select_list} FROM {CLICK_TABLE} GROUP BY user_name",
            )
        )

    record_counts(0)
    await_all(
        insert_stream(
            shop.stream("click_events").select("id", "username", "url"),
            CLICK_TABLE,
            workspace.progress(),
        )
    )
    record_counts(1)
    insert(
        CLICK_TABLE,
        select_matching_values(spark, CLICK_TABLE, "user_name", FILTER_USER),
        ["user_name"],
    )
    record_counts(2)
    return counts_table.read()


def stream_query_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert a query on the click table to an append-only stream and return the consumed rows."""
    workspace = Workspace(spark)
    create_click_table(workspace, ShopDataset(spark, sf_dir))
    result_df = select_matching_values(spark, CLICK_TABLE, "user_name", FILTER_USER)
    return workspace.consume(to_append_stream(result_df, workspace.path("handoff")))


def stream_query_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert a query on the click table to a changelog stream and return the consumed rows."""
    workspace = Workspace(spark)
    create_click_table(workspace, ShopDataset(spark, sf_dir))
    result_df = select_matching_values(spark, CLICK_TABLE, "user_name", FILTER_USER)
    return workspace.consume(to_changelog_stream(result_df, workspace.path("handoff")))
