"""Compare a keyed copy with its source. Null equals null, and text is compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.changes import transition
from clickwake.functions.hashing import fingerprint
from clickwake.functions.names import quoted
from clickwake.operators.events import key_changes
from clickwake.operators.timeline import Timeline


def differences(
    copy: DataFrame, source: DataFrame, key: Sequence[str], null_keys: bool = True
) -> DataFrame:
    """The fewest changes, as `op` and the row, that make `copy` equal to `source`.

    Turn `null_keys` off if no key of `source` holds a null. A source that is partitioned by its key
    then stays in place, where a join that matches nulls would shuffle it again.
    """
    columns = [quoted(name) for name in copy.columns]
    # As a struct, a key with nulls matches itself.
    join_key = ["_key"] if null_keys else [quoted(name) for name in key]

    def keyed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*columns, F.struct(*key).alias("_key")).alias(side)

    def row_of(side: str, present: Column) -> Column:
        return F.when(present, F.struct(*(f"{side}.{name}" for name in columns)))

    matched = F.expr(
        " AND ".join(f"_copy.{name} = _source.{name}" for name in join_key)
    )
    in_source = F.isnotnull(f"_source.{join_key[0]}")
    old = row_of("_copy", matched | ~in_source)
    new = row_of("_source", in_source)
    joined = keyed(copy, "_copy").join(keyed(source, "_source"), matched, "full")
    pairs = joined.select(old.alias("old"), new.alias("new"))
    return pairs.select(transition("old", "new")).select("op", "image.*")


def disagreements(copy: DataFrame, source: Timeline) -> DataFrame:
    """The keys on which a copy differs from the current state of its source.

    `problem` is `missing`, `extra` or `different`. `in_log` tells whether any retained event
    touches the key: then replaying the log would heal it, and otherwise the copy has drifted.
    """
    key = [quoted(name) for name in source.key]
    row = source.row
    # All three inputs meet in one aggregation. Events up to the snapshot only count as logged.
    logged = key_changes(source.events, source.key).selectExpr(
        *key,
        f"IF(seq > {source.position:d}L, seq, NULL) AS seq",
        "after",
        "true AS logged",
    )
    facts = logged.unionByName(
        source.snapshot.selectExpr(
            *key, f"{source.position:d}L AS seq", f"{row} AS after"
        ),
        allowMissingColumns=True,
    ).unionByName(copy.selectExpr(*key, f"{row} AS copied"), allowMissingColumns=True)
    states = facts.groupBy(*key).agg(
        F.expr("max_by(after, seq) AS current"),
        F.expr("any_value(copied, true) AS copied"),
        F.expr("count(logged) > 0 AS in_log"),
    )
    problem = "CASE WHEN copied IS NULL THEN 'missing' WHEN current IS NULL THEN 'extra' ELSE 'different' END"
    return states.where("NOT current <=> copied").selectExpr(
        *key, f"{problem} AS problem", "in_log"
    )


def compare_ranges(
    copy: DataFrame, source: DataFrame, key: str, width: int
) -> DataFrame:
    """Row counts, and whether both tables agree, for each range of `width` integer keys.

    Each row is reduced to a 128-bit fingerprint where it lies, and equal rows cancel out, so
    only one small record per range and task is shuffled.
    """
    range_no = f"{quoted(key)} DIV {width:d} - IF({quoted(key)} % {width:d} < 0, 1, 0) AS range_no"

    def fingerprints(rows: DataFrame, in_source: bool) -> DataFrame:
        hashes = (
            fingerprint(copy.columns, seed).alias(f"hash_{seed}") for seed in (1, 2)
        )
        return rows.select(
            F.expr(range_no), F.lit(in_source).alias("in_source"), *hashes
        )

    return (
        fingerprints(source, True)
        .union(fingerprints(copy, False))
        .groupBy("range_no")
        .agg(
            F.expr("count_if(in_source) AS source_rows"),
            F.expr("count_if(NOT in_source) AS copy_rows"),
            F.expr("bit_xor(hash_1) = 0 AND bit_xor(hash_2) = 0 AS in_sync"),
        )
    )
