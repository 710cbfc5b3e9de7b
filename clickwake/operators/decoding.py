"""Decode raw JSON lines in the `payload` column into typed records and CDC events.

Other input columns are passed through. Rejected lines keep their raw payload for quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from clickwake.functions.names import as_schema
from clickwake.functions.strict_json import PARSED_COLUMN, JsonValue, parse
from clickwake.operators.events import (
    VALID_OP_CONDITION,
    any_required_image_sql,
    has_null_key_sql,
)
from clickwake.plans.reuse import block_filter_pushdown

_MISSING_SOURCE_CONDITION = "src_db IS NULL OR src_table IS NULL"
_SOURCE_FIELDS = dict.fromkeys(["db", "table"])


def _with_rejection_reason(decoded_df: DataFrame, reason_sql: str) -> DataFrame:
    validated_df = decoded_df.selectExpr(
        f"* EXCEPT ({PARSED_COLUMN})", f"{reason_sql} AS _reason"
    )
    return block_filter_pushdown(validated_df).withColumn(
        "payload", F.expr("nvl2(_reason, payload, NULL)")
    )


def decode_records(raw_df: DataFrame, record_schema: str | StructType) -> DataFrame:
    """Decode each line into a `record` struct, setting `_reason` if it doesn't match the schema.

    Missing fields become null and undeclared fields are ignored. Field names must match exactly.
    """
    schema = as_schema(record_schema)
    parsed_df, json = parse(raw_df, "payload", dict.fromkeys(schema.names))
    decoded_df = parsed_df.selectExpr("*", f"{json.decoded_row(schema)} AS record")
    reason_sql = f"""
        CASE WHEN NOT {json.is_object()} THEN 'bad_json'
             WHEN {json.lost_in("record", schema.names)} THEN 'bad_value'
        END"""
    return _with_rejection_reason(decoded_df, reason_sql)


def _source_name_exprs(json: JsonValue) -> list[str]:
    return [
        f"{json['source'][name].decoded(StringType())} AS src_{name}"
        for name in ("db", "table")
    ]


def with_source_table(raw_df: DataFrame) -> DataFrame:
    """Add each line's source table as `src_db` and `src_table`. Both are null if either is missing."""
    parsed_df, json = parse(raw_df, "payload", {"source": _SOURCE_FIELDS})
    with_source_df = parsed_df.selectExpr(
        f"* EXCEPT ({PARSED_COLUMN})", *_source_name_exprs(json)
    )
    return with_source_df.withColumns(
        {
            name: F.expr(f"IF({_MISSING_SOURCE_CONDITION}, NULL, {name})")
            for name in ("src_db", "src_table")
        }
    )


def _binlog_position_exprs(json: JsonValue) -> list[str]:
    """Build SQL for `seq` (the binlog file number) and `_within` (the position within that file).

    `seq` is null unless the file, offset and row are all valid.
    """
    file, op = (
        value.decoded(StringType()) for value in (json["source"]["file"], json["op"])
    )
    offset, row = (json["source"][name].decoded(LongType()) for name in ("pos", "row"))
    file_number = rf"TRY_CAST(regexp_extract({file}, r'\.([0-9]{{1,18}})\z') AS BIGINT)"
    return [
        f"IF({offset} IS NULL OR {row} IS NULL, NULL, {file_number}) AS seq",
        f"array({offset}, {row}, IF({op} = 'r', 0, 1)) AS _within",
    ]


def decode_events(
    raw_df: DataFrame,
    row_schema: str | StructType,
    key_cols: Sequence[str],
    table: str,
    database: str | None = None,
    binlog: bool = False,
) -> DataFrame:
    """Decode and validate one table's events from a multi-table CDC log.

    A line looks like `{"op": "u", "seq": 9, "source": {"db": ..., "table": ...}, "before": {...},
    "after": {...}}`. Lines for other tables are skipped. If `database` is omitted, tables with that
    name are read from all databases and distinguished by `src_db`. A line with no source table could
    belong to the requested table, so it is kept with a `_reason` like any other invalid line.

    With `binlog`, lines have `file`, `pos` and `row` under `source` instead of `seq`. The file number
    is used as `seq`, and `_within` orders events within the file, with snapshot rows first on ties.
    """
    schema = as_schema(row_schema)
    image_fields = dict.fromkeys(schema.names)
    source_fields = _SOURCE_FIELDS | dict.fromkeys(
        ["file", "pos", "row"] if binlog else []
    )
    parsed_df, json = parse(
        raw_df,
        "payload",
        {
            "op": None,
            "seq": None,
            "source": source_fields,
            "before": image_fields,
            "after": image_fields,
        },
    )
    table_filter = F.col("src_table") == table
    if database is not None:
        table_filter &= F.col("src_db") == database
    filtered_df = block_filter_pushdown(
        parsed_df.selectExpr("*", *_source_name_exprs(json))
    ).where(table_filter | F.expr(_MISSING_SOURCE_CONDITION))
    decoded_df = filtered_df.selectExpr(
        "*",
        f"{json['op'].decoded(StringType())} AS op",
        *(
            _binlog_position_exprs(json)
            if binlog
            else [f"{json['seq'].decoded(LongType())} AS seq"]
        ),
        f"{json['before'].decoded_row(schema)} AS before",
        f"{json['after'].decoded_row(schema)} AS after",
    )
    # The nested conditions re-read the JSON document only for lines already known to be invalid.
    missing_image_sql = any_required_image_sql(
        lambda image: f"NOT {json[image].is_object()}"
    )
    reason_sql = f"""
        CASE WHEN {_MISSING_SOURCE_CONDITION} THEN IF({json.is_object()}, 'no_source', 'bad_json')
             WHEN ({VALID_OP_CONDITION}) IS NOT TRUE THEN 'bad_op'
             WHEN seq IS NULL THEN 'bad_seq'
             WHEN {has_null_key_sql(key_cols)} THEN IF({missing_image_sql}, 'no_image', 'bad_key')
             WHEN {any_required_image_sql(lambda image: json[image].lost_in(image, schema.names))} THEN 'bad_value'
        END"""
    return _with_rejection_reason(decoded_df, reason_sql)


def add_database_to_images(events: DataFrame) -> DataFrame:
    """Add `src_db` to both row images so it can be part of the key in a multi-shard replica."""
    images = {
        image: events[image].withField("src_db", events["src_db"])
        for image in ("before", "after")
    }
    return events.withColumns(images)
