"""Small synthetic shop tables that cover the edge cases their schemas allow.

The data is skewed: one user and one id account for a third of the rows. It includes null, extreme
and nearly equal values, low-cardinality ids that often collide, duplicate rows, logs shuffled
across files, and deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from clickwake.queries.shop import SCHEMAS
from tests.support import write_stream_file

FILES_PER_TABLE = 3
SNAPSHOT_POSITION = 2**40
USERS = [
    None,
    "",
    "Bob",
    "Bob",
    "bob",
    "Bob ",
    "null",
    "a'b\"c\\",
    "two\nlines\r\n",
    "x\x1e\n\x1f\t",
    "é",
    "é",
]
USERS += ["￮", "\U0001f600", "long" * 100]
URLS = [
    None,
    None,
    "",
    " ",
    "null",
    "./start",
    "./item?id=1",
    "./item?id=2",
    "?",
    "./a]b, c",
    "./" + "x" * 8000,
]
IDS = [
    -(2**63),
    -(2**31) - 1,
    -(2**31),
    -101,
    -100,
    -1,
    0,
    2,
    3,
    4,
    63,
    64,
    66,
    99,
    100,
    2**31 - 1,
    2**31,
    2**63 - 1,
]
# The night daylight saving time starts in the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 8, 20)
MALFORMED_LINES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{}",
    "{} {}",
    "{},{}",
    "{}]",
    "{'id': 1}",
    '{"id": 1',
]
IGNORED_FIELDS = [
    '"ts_ms": 1, "ts_ms": 2',
    '"x": {"id": 1, "id": "\\":"}, "x": []',
    f'"x": {"9" * 1500}',
]
INVALID_VALUES = [None, 7, -1, 1.0, 1.5, "7", True, [], {}, 2**31, 2**63, -(2**63) - 1]


class _RandomDataGenerator(random.Random):
    def user(self) -> str | None:
        return "guest" if self.random() < 1 / 3 else self.choice(USERS)

    def record_id(self) -> int | None:
        return 1 if self.random() < 1 / 3 else self.choice([*IDS, None])

    def row(self) -> tuple:
        return self.record_id(), self.user(), self.choice(URLS)

    def moment(self) -> datetime:
        return BASE_TIMESTAMP + timedelta(
            minutes=15 * self.randrange(60), microseconds=self.choice([0, 0, 1])
        )

    def or_null(self, value):
        return None if self.random() < 0.08 else value

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[-1:] * 30
        return self.sample(rows, len(rows))

    def line(self, document: dict) -> str | None:
        if self.random() < 0.08:
            return self.choice(MALFORMED_LINES)
        if self.random() < 0.35:
            target = self.choice(
                [
                    document,
                    *(value for value in document.values() if isinstance(value, dict)),
                ]
            )
            field = self.choice(list(target))
            if self.random() < 0.3:
                target[field.title()] = target.pop(field)
            else:
                target[field] = self.choice(INVALID_VALUES)
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.3:
            text = text.replace('{"', f'{{{self.choice(IGNORED_FIELDS)}, "')
        return text + self.choice(["", "", "", "", " \n", " x"])

    def event(self) -> dict:
        source = {
            "db": self.choice(["test"] * 4 + ["Test", ""]),
            "table": self.choice(["click"] * 5 + ["wish_list"] * 2 + ["Click", "../7"]),
        }
        if source["table"] == "wish_list":
            images = (
                {
                    "wish_id": self.record_id(),
                    "owner": self.user(),
                    "amount": self.record_id(),
                }
                for _ in range(2)
            )
        else:
            images = (
                dict(zip(["record_id", "user_name", "url"], self.row()))
                for _ in range(2)
            )
        return {
            "op": self.choice("ccruudx"),
            "source": source,
            **dict(zip(["before", "after"], images)),
        }

    def change_line(self) -> str | None:
        return self.line(self.event() | {"seq": self.randrange(40)})

    def binlog_line(self) -> str | None:
        event = self.event()
        files = [
            "bin.999999",
            "a.7/bin.0999999",
            "bin.1000000",
            f"bin.{'9' * 18}",
            f"bin.{'1' * 19}",
            "bin.7\n",
            "7",
        ]
        position = map(self.choice, [files, [-1, 4, 2**63 - 1], [0, 9]])
        event["source"].update(zip(["file", "pos", "row"], position))
        line = self.line(event)
        if line and self.random() < 0.1:
            field = self.choice(["op", "source", "db", "pos", "before", "after", "url"])
            return line.replace(f'"{field}":', f'"{field}": null, "{field}":', 1)
        return line


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    clicks = [
        (
            rng.user(),
            rng.choice(URLS),
            rng.record_id(),
            rng.or_null(rng.randrange(6)),
            rng.or_null(rng.moment()),
        )
        for _ in range(600)
    ]
    clicks.append(("never a url", None, 5, 1, BASE_TIMESTAMP))
    ops = [*"ccruuuuud", "U", ""]
    events = [
        (
            seq,
            rng.choice(ops),
            *rng.row(),
            *rng.row(),
            rng.moment(),
            rng.or_null(rng.moment()),
        )
        for seq in range(SNAPSHOT_POSITION - 12, SNAPSHOT_POSITION + 200)
    ]
    row_kinds = ["+I", "+I", "+U", "-U", "-D", "+i"]
    kind_seq_pairs = sorted(
        {(rng.choice(row_kinds), rng.randrange(-20, 200)) for _ in range(500)}
    )
    row_pool = [rng.row() for _ in range(40)]
    snapshot = [(key, *rng.row()[1:]) for key in [1, *IDS[::2], *range(1000, 1300, 40)]]
    return {
        "click_events": [
            (7 * index - 50, *click) for index, click in enumerate(clicks)
        ],
        "click_lines": [
            (line_number, rng.line(dict(zip(["id", "user", "url"], rng.row()))))
            for line_number in range(300)
        ],
        "click_records": rng.with_repeats(
            [rng.row() for _ in range(200)] + [(None, None, None)]
        ),
        "click_changelog": rng.with_repeats(
            [(*pair, *rng.choice(row_pool)) for pair in kind_seq_pairs]
        ),
        "click_snapshot": [
            (*row, SNAPSHOT_POSITION - index % 2) for index, row in enumerate(snapshot)
        ],
        "click_binlog": rng.with_repeats(events),
        "click_replica": [
            *snapshot[-6:],
            *((key, *rng.row()[1:]) for key in [*IDS[::3], 1000, 5000]),
        ],
        "cdc_lines": [
            (line_number, rng.change_line())
            for line_number in rng.sample(range(600), 600)
        ],
        "binlog_lines": [
            (line_number, rng.binlog_line())
            for line_number in rng.sample(range(-99, 1100), 1000)
        ],
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Split each table across consecutive files, reversing the row order within each file."""
    for name, rows in rows_by_table.items():
        for index in range(FILES_PER_TABLE):
            file_rows = rows[
                len(rows)
                * index
                // FILES_PER_TABLE : len(rows)
                * (index + 1)
                // FILES_PER_TABLE
            ]
            write_stream_file(
                output_dir / f"{name}.parquet", reversed(file_rows), SCHEMAS[name]
            )
    return str(output_dir)
