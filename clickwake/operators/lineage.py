"""Track row lineage across any number of primary key changes.

A *move* is an update that changes a row's primary key. Successive moves of a row form a chain.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.names import quoted
from clickwake.operators.events import to_key_changes
from clickwake.plans.ordered import KeyedOrder
from clickwake.plans.reuse import materialized

# Pointer jumps per pass. Each pass multiplies the distance covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def _build_move_links(events: DataFrame, key_col: str) -> DataFrame:
    """Return a `forward` and a backward row per move, with `link` pointing to the adjacent move.

    A move follows another if its old id is the other's new id, with no insert, delete or other
    move to that id in between.
    """
    changes = to_key_changes(events, [key_col], "op").where(
        "before IS NULL OR after IS NULL"
    )
    id_changes = changes.selectExpr(
        f"{quoted(key_col)} AS id",
        "seq",
        "IF(op = 'u', before IS NULL, NULL) AS arrives",
    )
    with_neighbours = KeyedOrder.balanced_for(id_changes, ["id"], "seq").neighbours(
        id_changes.distinct(), "arrives"
    )
    link_sql = """CASE WHEN arrives AND NOT following.arrives THEN following.seq
                   WHEN NOT arrives AND previous.arrives THEN previous.seq END"""
    return with_neighbours.where("arrives IS NOT NULL").selectExpr(
        "arrives AS forward",
        "seq",
        f"{link_sql} AS link",
        f"IF({link_sql} IS NULL, 0L, 1L) AS distance",
        "id AS end_id",
    )


def _jump_pointers(pointers: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each link with the link of the move it points to.

    Links point to distinct moves and resolved pointers join to themselves, so the join is not
    skewed regardless of chain length.
    """
    targets = links.toDF(*(f"ahead_{name}" for name in links.columns))
    return pointers.join(
        targets, F.expr("forward = ahead_forward AND coalesce(link, seq) = ahead_seq")
    ).selectExpr(
        "forward",
        "seq",
        "IF(link IS NULL, NULL, ahead_link) AS link",
        "IF(link IS NULL, distance, distance + ahead_distance) AS distance",
        "IF(link IS NULL, end_id, ahead_end_id) AS end_id",
    )


def resolve_key_change_chains(events: DataFrame, key_col: str) -> DataFrame:
    """For each update that changes `key_col`, return its chain's `first_id` and `last_id` and its `hop` number.

    Both ends of a chain are found by pointer jumping, so the number of passes is logarithmic in
    the length of the longest chain and no chain has to be collected into a single partition.
    """
    pointers = materialized(_build_move_links(events, key_col), "lineage")
    resolved_dfs: list[DataFrame] = []
    while not pointers.where("link IS NOT NULL").isEmpty():
        links = functools.reduce(DataFrame.union, resolved_dfs, pointers)
        resolved_dfs.append(pointers.where("link IS NULL"))
        pointers = pointers.where("link IS NOT NULL")
        for _ in range(JUMPS_PER_PASS):
            pointers = _jump_pointers(pointers, links)
        pointers = materialized(pointers, "lineage")
    return (
        functools.reduce(DataFrame.union, resolved_dfs, pointers)
        .groupBy("seq")
        .agg(
            F.expr("max(IF(forward, NULL, end_id)) AS first_id"),
            F.expr("max(IF(forward, end_id, NULL)) AS last_id"),
            F.expr("max(IF(forward, NULL, distance)) + 1 AS hop"),
        )
    )
