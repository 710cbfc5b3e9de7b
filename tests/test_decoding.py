"""Tests for strict decoding of JSON lines. The malformed lines are synthetic."""

from __future__ import annotations

import json
from itertools import pairwise

import pytest

from clickwake.operators.decoding import decode_events, decode_records
from clickwake.operators.screening import filter_valid
from tests.support import create_df, get_executed_plan

LINE_COLUMNS = "line_no BIGINT, payload STRING"
RECORD_COLUMNS = "user STRING, id INT, score DOUBLE, known BOOLEAN"
NULL_RECORD = (None, None, None, None)

VALID_PAYLOADS = {
    "{}": NULL_RECORD,
    ' {"id" : -2147483648,\n"user":""} ': ("", -2147483648, None, None),
    r'{"user":"é\"\\\n😀","id":-0}': ('é"\\\n\U0001f600', 0, None, None),
    '{"user":"4711","score":2,"known":false}': ("4711", None, 2.0, False),
    '{"score":1.5e2,"other":[{"id":"x"}]}': (None, None, 150.0, None),
    '{"User":7,"ID":"x","user":null}': NULL_RECORD,
    '{"user":"a","id":1,"x":1,"x":2}': ("a", 1, None, None),
    r'{"x":{"id":1,"id":2},"\u0075ser":"\":","score":1.0,"known":null}': (
        '":',
        None,
        1.0,
        None,
    ),
    f'{{"x":-{"7" * 1500}.{"1" * 1500},"user":"{"7" * 400}"}}': (
        "7" * 400,
        None,
        None,
        None,
    ),
}
NOT_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[]",
    "[{}]",
    '{"id":1',
    '{"id":1,}',
    "{'id':1}",
    '{"id":01}',
]
NOT_JSON_OBJECTS += [
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{},0]",
    '{"x":NaN}',
    '{"user":"a\tb"}',
    r'{"user":"a\x,"id":1}',
]
NOT_JSON_OBJECTS += [
    '{"x":1,"x":2} x',
    '{"x":1,"x":02}',
    '[{"x":1,"x":2}]',
    '{"x":1,"x":"cut off',
]
WRONG_TYPE_PAYLOADS = [
    '{"user":7}',
    '{"user":true}',
    '{"user":["a"]}',
    '{"user":{}}',
    '{"id":"7"}',
    '{"id":true}',
]
WRONG_TYPE_PAYLOADS += [
    '{"id":1.0}',
    '{"id":1e2}',
    '{"id":2147483648}',
    '{"id":36893488147419103232}',
]
WRONG_TYPE_PAYLOADS += [
    '{"score":"1"}',
    '{"known":1}',
    '{"id":1.0,"x":1,"x":2}',
    '{"id":1,"id":1}',
    '{"id":null,"id":null}',
]


def create_lines_df(spark, payloads):
    return create_df(spark, enumerate(payloads), LINE_COLUMNS)


def test_decodes_valid_lines_without_type_coercion(spark):
    decoded_rows = (
        decode_records(create_lines_df(spark, VALID_PAYLOADS), RECORD_COLUMNS)
        .orderBy("line_no")
        .collect()
    )
    assert [(row["_reason"], tuple(row.record)) for row in decoded_rows] == [
        (None, record) for record in VALID_PAYLOADS.values()
    ]


@pytest.mark.parametrize(
    "payloads, reason",
    [(NOT_JSON_OBJECTS, "bad_json"), (WRONG_TYPE_PAYLOADS, "bad_value")],
)
def test_invalid_lines_keep_raw_payload_and_get_rejection_reason(
    spark, payloads, reason
):
    decoded_rows = decode_records(
        create_lines_df(spark, payloads), RECORD_COLUMNS
    ).collect()
    assert {row.payload: row["_reason"] for row in decoded_rows} == dict.fromkeys(
        payloads, reason
    )


def test_invalid_events_get_first_matching_rejection_reason(spark):
    valid_event = {
        "op": "u",
        "seq": 1,
        "source": {"db": "shop", "table": "click"},
        "before": {"id": 1},
        "after": {"id": 2},
    }
    cases = [
        ({}, None),
        ({"op": "c", "before": "not needed"}, None),
        ({"op": "d", "after": {"user": 7}}, None),
        ({"source": {"db": 7, "table": "other"}, "op": "x"}, "no_source"),
        ({"source": [valid_event["source"]]}, "no_source"),
        ({"op": "U", "seq": None}, "bad_op"),
        ({"seq": 1.0, "after": None}, "bad_seq"),
        ({"before": {"id": None}, "after": [{"id": 2}]}, "no_image"),
        ({"before": {"id": 1, "user": 7}, "after": {}}, "bad_key"),
        ({"before": {"id": 1, "user": 7}}, "bad_value"),
    ]
    other_table_overrides = [
        {"source": {"db": "shop", "table": "Click"}, "op": "x"},
        {"source": {"db": "", "table": "click"}},
    ]
    payloads = [
        json.dumps(valid_event | overrides)
        for overrides in [overrides for overrides, _ in cases] + other_table_overrides
    ]
    decoded_df = decode_events(
        create_lines_df(spark, payloads),
        "id BIGINT, user STRING",
        ["id"],
        "click",
        "shop",
    )
    assert [row["_reason"] for row in decoded_df.orderBy("line_no").collect()] == [
        reason for _, reason in cases
    ]


def test_binlog_positions_map_to_strictly_increasing_sequence(spark):
    binlog_positions = [
        ("log.1.000009", 4, 0, "r"),
        ("log.9", 4, 0, "c"),
        ("log.9", 4, 99, "r"),
        ("log.9", 5, 0, "c"),
    ]
    binlog_positions += [
        ("log.9", 2**40, 0, "c"),
        ("log.10", 4, 0, "c"),
        ("no number", 4, 0, "c"),
        ("log.11", None, 0, "c"),
    ]
    binlog_events = (
        {
            "op": op,
            "source": {
                "db": "shop",
                "table": "click",
                "file": file,
                "pos": pos,
                "row": row,
            },
            "after": {"id": 1},
        }
        for file, pos, row, op in binlog_positions
    )
    decoded_df = decode_events(
        create_lines_df(spark, map(json.dumps, binlog_events)),
        "id BIGINT",
        ["id"],
        "click",
        binlog=True,
    )
    events = decoded_df.orderBy("line_no").collect()
    assert all(
        (prev.seq, prev["_within"]) < (curr.seq, curr["_within"])
        for prev, curr in pairwise(events[:6])
    )
    assert [event["_reason"] for event in events] == [None] * 6 + ["bad_seq"] * 2


def test_parses_each_line_once_with_fallback_only_on_failure(spark):
    lines_df = spark.range(1).selectExpr("string(id) AS payload")
    for decoded_df in (
        decode_records(lines_df, RECORD_COLUMNS),
        decode_events(lines_df, RECORD_COLUMNS, ["id"], "click"),
    ):
        plan_prefix, _, _ = get_executed_plan(filter_valid(decoded_df)).split(
            "parseJson"
        )
        assert "coalesce(" in plan_prefix.splitlines()[-1]
