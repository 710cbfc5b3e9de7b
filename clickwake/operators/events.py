"""Operators for change data capture (CDC) events.

An event has a log position `seq`, an `op` (`c` insert, `r` snapshot read, `u` update, `d` delete)
and the row images `before` and `after` as structs. If a position doesn't fit in a single number,
the `_within` array holds its remaining components.

Most jobs process events per key, as *key changes*: the key columns, `seq`, and the images for that
key. An update that modifies the key produces two key changes, a delete of the old key and a write
to the new one. In a key change, a null `after` always means the key was deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.names import quoted
from clickwake.operators.changelog import as_inserts

VALID_OP_CONDITION = "op IN ('c', 'r', 'u', 'd')"
IMAGE_REQUIRED_CONDITIONS = {
    "before": "op IN ('u', 'd')",
    "after": "op IN ('c', 'r', 'u')",
}


def nest_images(
    log: DataFrame, before: Mapping[str, str], after: Mapping[str, str]
) -> DataFrame:
    """Convert a flat log into events. `before` and `after` map image fields to log columns."""
    image_exprs = (
        f"struct({', '.join(f'{quoted(column_map[name])} AS {quoted(name)}' for name in after)}) AS {image}"
        for image, column_map in (("before", before), ("after", after))
    )
    return log.selectExpr("*", *image_exprs).drop(*before.values(), *after.values())


def to_insert_events(df: DataFrame, seq_col: str, columns: Sequence[str]) -> DataFrame:
    """Convert each row into an insert event for `columns`, using `seq_col` as the log position."""
    inserts = df.select(
        F.lit("c").alias("op"),
        df[seq_col].alias("seq"),
        F.struct(*columns).alias("after"),
    )
    return inserts.withColumn(
        "before", F.lit(None).cast(inserts.schema["after"].dataType)
    )


def any_required_image_sql(build_condition: Callable[[str], str]) -> str:
    """Build a SQL predicate that is true if a condition holds for any image the op requires.

    `build_condition` takes an image name and returns the SQL condition for that image.
    """
    return " OR ".join(
        f"{is_required} AND ({build_condition(image)})"
        for image, is_required in IMAGE_REQUIRED_CONDITIONS.items()
    )


def has_null_key_sql(key_cols: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any image the op requires has a null key column."""
    return any_required_image_sql(
        lambda image: " OR ".join(
            f"{image}.{quoted(name)} IS NULL" for name in key_cols
        )
    )


def validate_events(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Set `_reason` on events with an invalid op, a null `seq` or a null key column."""
    return events.selectExpr(
        "*",
        f"""CASE WHEN ({VALID_OP_CONDITION}) IS NOT TRUE THEN 'bad_op'
                 WHEN seq IS NULL THEN 'bad_seq'
                 WHEN {has_null_key_sql(key_cols)} THEN 'bad_key' END AS _reason""",
    )


def filter_after_position(events: DataFrame, position: int) -> DataFrame:
    """Drop events already reflected in a snapshot taken at `position`."""
    return events.where(f"seq > {position:d}L OR seq IS NULL")


def to_changelog(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert events into one changelog row per image, as logged, with `passthrough_cols` first."""
    explode_images_sql = """
        inline(CASE op
            WHEN 'u' THEN array(struct('-U' AS op, before AS image), struct('+U' AS op, after AS image))
            WHEN 'd' THEN array(struct('-D' AS op, before AS image))
            ELSE array(struct('+I' AS op, after AS image))
        END)"""
    return events.selectExpr(
        *map(quoted, passthrough_cols), "seq", explode_images_sql
    ).select(*passthrough_cols, "op", "seq", "image.*")


def union_snapshot_and_log(
    snapshot: DataFrame, position: int, events: DataFrame
) -> DataFrame:
    """Build a gap-free changelog from the snapshot (as inserts) and the deduplicated events after it."""
    post_snapshot_changes = to_changelog(
        filter_after_position(events, position)
    ).distinct()
    return as_inserts(snapshot, F.lit(position)).unionByName(post_snapshot_changes)


def to_key_changes(
    events: DataFrame, key_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Emit one key change for each key an event affects, retaining `passthrough_cols`."""
    same_key_sql = " AND ".join(
        f"before.{name} = after.{name}" for name in map(quoted, key_cols)
    )
    delete_sql = "struct(before, NULL AS after)"
    write_sql = "struct(NULL AS before, after)"
    explode_changes_sql = f"""
        inline(CASE
            WHEN op = 'u' AND {same_key_sql} THEN array(struct(before, after))
            WHEN op = 'u' THEN array({delete_sql}, {write_sql})
            WHEN op = 'd' THEN array({delete_sql})
            ELSE array({write_sql})
        END)"""
    key_exprs = (
        f"coalesce(after.{name}, before.{name}) AS {name}"
        for name in map(quoted, key_cols)
    )
    return events.selectExpr(
        "seq", *map(quoted, passthrough_cols), explode_changes_sql
    ).selectExpr(*key_exprs, "*")


def compact_events(
    events: DataFrame, key_cols: Sequence[str], tie: str | None = None
) -> DataFrame:
    """Compact events to one upsert or delete per key, ready for `Table.merge`.

    Merging the result into any keyed table is equivalent to applying all the events in order.
    The `tie` column breaks ties between events at the same position. Duplicates and input order
    don't affect the result.
    """
    tiebreaker = events[tie] if tie else F.lit(0)
    if "_within" in events.columns:
        tiebreaker = F.array_append("_within", tiebreaker.cast("long"))
    changes = to_key_changes(events.withColumn("_tie", tiebreaker), key_cols, "_tie")
    value_exprs = (
        f"after.{quoted(name)}"
        for name in events.schema["after"].dataType.names
        if name not in key_cols
    )
    # Structs compare field by field, so max() picks the action at the latest position.
    action_sql = f"struct({', '.join(['seq AS _seq', '_tie', 'after IS NULL AS _deleted', *value_exprs])})"
    return (
        changes.groupBy(*key_cols)
        .agg(F.expr(f"max({action_sql}) AS action"))
        .select(*key_cols, "action.*")
    )
