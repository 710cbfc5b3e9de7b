"""Full table snapshots, each tied to a position in the table's CDC log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LOG_POSITION = -(2**63)


def get_max_position(df: DataFrame, position_col: str = "seq") -> int:
    """Return the maximum log position, or `MIN_LOG_POSITION` for empty input so that no events are skipped."""
    position = df.agg(F.max(position_col)).first()[0]
    return MIN_LOG_POSITION if position is None else position


@dataclass(frozen=True)
class Snapshot:
    """Callables that take a table snapshot. Both are lazy because a resumed job needs neither.

    `position` is called first, and `rows` must then reflect at least all events up to it. The
    table needs no lock and may change during the read: any concurrent change appears in the log
    after that position, so the replica is consistent once it has caught up.
    """

    position: Callable[[], int]
    rows: Callable[[], DataFrame]

    @classmethod
    def stamped(
        cls, read_export: Callable[[], DataFrame], position_col: str
    ) -> Snapshot:
        """Create a snapshot from an export whose `position_col` holds the log position at export time."""
        return cls(
            lambda: get_max_position(read_export(), position_col),
            lambda: read_export().drop(position_col),
        )
