"""Queries over the changelog of a click table with no primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickwake.operators import changelog
from clickwake.operators.counts import to_count_changelog
from clickwake.operators.screening import filter_valid, quarantine_invalid_rows
from clickwake.queries.shop import CLICK_KEY, ShopDataset
from clickwake.queries.workspace import Workspace
from clickwake.streaming.counting import NET_COUNT_COLUMNS, maintain_net_counts
from clickwake.streaming.ingest import append_messages
from clickwake.streaming.printing import print_changes
from clickwake.streaming.progress import await_all

_DEDUPLICATED_CHANGES_SQL = """
WITH changes AS (
    SELECT DISTINCT *, CASE WHEN op IN ('+I', '+U') THEN 1 ELSE -1 END AS sign,
           list_position(['-D', '-U', '+I', '+U'], op) AS kind_rank
    FROM click_changelog WHERE op IN ('+I', '+U', '-U', '-D'))
"""
PROJECTED_CHANGES_SQL = "SELECT op, seq, record_id, url FROM click_changelog"
MESSAGES_SQL = """
SELECT op IN ('+I', '+U') AS is_add, seq, record_id, user_name, url
FROM click_changelog WHERE op IN ('+I', '+U', '-U', '-D')
"""
CHANGE_LINES_SQL = """
SELECT seq, op || '[' || coalesce(CAST(record_id AS VARCHAR), 'null') || ', ' || coalesce(user_name, 'null')
            || ', ' || coalesce(url, 'null') || ']' AS line
FROM click_changelog
"""
LATEST_ROWS_SQL = f"""{_DEDUPLICATED_CHANGES_SQL}
SELECT record_id, user_name, url FROM changes WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, kind_rank DESC) = 1 AND sign = 1
"""
LATEST_LIVE_ROWS_SQL = f"""{_DEDUPLICATED_CHANGES_SQL},
live_additions AS (
    SELECT * FROM changes WHERE record_id IS NOT NULL
    QUALIFY sum(sign) OVER (PARTITION BY record_id, user_name, url) > 0 AND sign = 1)
SELECT record_id, user_name, url FROM live_additions
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC, kind_rank DESC) = 1
"""
ALL_LIVE_ROWS_SQL = f"""{_DEDUPLICATED_CHANGES_SQL}
SELECT record_id, user_name, url FROM changes WHERE sign = 1
EXCEPT ALL SELECT record_id, user_name, url FROM changes WHERE sign = -1
"""
NET_COUNTS_SQL = f"""{_DEDUPLICATED_CHANGES_SQL}
SELECT user_name, CAST(sum(sign) AS BIGINT) AS row_count, CAST(sum(if(url IS NULL, 0, sign)) AS BIGINT) AS url_count
FROM changes GROUP BY user_name HAVING row_count > 0
"""
NET_COUNT_CHANGES_SQL = f"""{_DEDUPLICATED_CHANGES_SQL},
steps AS (SELECT user_name, seq, sum(sign) AS added, sum(if(url IS NULL, 0, sign)) AS urls FROM changes GROUP BY ALL),
states AS (
    SELECT user_name, seq, sum(added) OVER so_far - added > 0 AS was_there, sum(added) OVER so_far > 0 AS is_there,
           CAST(sum(urls) OVER so_far - urls AS BIGINT) AS old_count, CAST(sum(urls) OVER so_far AS BIGINT) AS new_count
    FROM steps WINDOW so_far AS (PARTITION BY user_name ORDER BY seq))
SELECT '+I' AS op, seq, user_name, new_count AS url_count FROM states WHERE is_there AND NOT was_there
UNION ALL SELECT '-D', seq, user_name, old_count FROM states WHERE was_there AND NOT is_there
UNION ALL SELECT '-U', seq, user_name, old_count FROM states WHERE was_there AND is_there AND old_count <> new_count
UNION ALL SELECT '+U', seq, user_name, new_count FROM states WHERE was_there AND is_there AND old_count <> new_count
"""


def _read_valid_changes(
    workspace: Workspace, shop: ShopDataset, key: Sequence[str] = ()
) -> DataFrame:
    return quarantine_invalid_rows(
        changelog.validate_changes(shop.read("click_changelog"), key),
        workspace.quarantine(),
    )


def project_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the ID and URL from a changelog stream, preserving each change's operation and sequence number."""
    changes = ShopDataset(spark, sf_dir).stream("click_changelog")
    return Workspace(spark).consume(changelog.project(changes, "record_id", "url"))


def encode_as_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode a changelog stream as add and retract messages, quarantining unknown operations."""
    workspace = Workspace(spark)
    changes = changelog.validate_changes(
        ShopDataset(spark, sf_dir).stream("click_changelog")
    )
    result_table = workspace.result_table(
        changelog.to_retract_stream(filter_valid(changes)).schema
    )
    await_all(
        append_messages(
            changes, result_table, workspace.quarantine(), workspace.progress()
        )
    )
    return result_table.read()


def print_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print every row of a changelog stream to a text log as received."""
    workspace = Workspace(spark)
    log = workspace.text_log()
    await_all(
        print_changes(
            ShopDataset(spark, sf_dir).stream("click_changelog"),
            log,
            workspace.progress(),
        )
    )
    return log.read()


def last_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the changelog as a keyed table by applying the latest change for each ID."""
    return changelog.materialize(
        _read_valid_changes(Workspace(spark), ShopDataset(spark, sf_dir), CLICK_KEY),
        CLICK_KEY,
    )


def newest_live_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the changelog as a keyed table holding the latest non-retracted row for each ID."""
    changes = _read_valid_changes(
        Workspace(spark), ShopDataset(spark, sf_dir), CLICK_KEY
    )
    return changelog.materialize_latest_live(changes, CLICK_KEY)


def rebuild_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a full snapshot of the keyless table, preserving legitimate duplicate rows."""
    workspace = Workspace(spark)
    return workspace.store(
        changelog.materialize_keyless(
            _read_valid_changes(workspace, ShopDataset(spark, sf_dir))
        )
    )


def live_net_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain per-user counts over a changelog stream, decrementing them on retractions."""
    workspace = Workspace(spark)
    counts_table = workspace.result_table(NET_COUNT_COLUMNS, ["user_name"])
    await_all(
        *maintain_net_counts(
            ShopDataset(spark, sf_dir).stream("click_changelog"),
            counts_table,
            workspace.progress(),
        )
    )
    return counts_table.read()


def count_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the table's changelog into a changelog of per-user counts."""
    return to_count_changelog(ShopDataset(spark, sf_dir).read("click_changelog"))
