"""Exact document deduplication by progressive filtering, using only DataFrame operations.

The first scan computes each text's length and prefix hash. Documents are grouped by length, and
those that share a length are then grouped by prefix hash as well. Only the remaining candidates are
hashed in full. Candidate groups are broadcast as bounded-size bitmaps, so neither texts nor hot keys
are shuffled. A bitmap false positive only costs an extra hash, which then shows the row to be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.rows import (
    column,
    filter_kept_rows,
    row_key,
    sanitize_text,
    mark_group_representative,
)
from clickwake.plans.matching import with_likely_match
from clickwake.plans.reuse import materialized

PREFIX_BYTES = 256


def normalized(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, by far the most common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def _find_candidate_keys(texts: DataFrame) -> DataFrame:
    """Return the `row_key` of each row that shares both length and prefix hash with another row."""
    fingerprints = texts.withColumn(
        "text", normalized(F.col("text")).cast("binary")
    ).select(
        "row_key",
        F.length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, PREFIX_BYTES)).alias("prefix"),
    )
    candidates = materialized(fingerprints, "outlines")
    for key_columns in (["length"], ["length", "prefix"]):
        duplicate_keys = (
            candidates.groupBy(key_columns)
            .count()
            .where("count > 1")
            .select(key_columns)
        )
        candidates = (
            with_likely_match(candidates, duplicate_keys)
            .where("_likely")
            .drop("_likely")
        )
    return candidates.select("row_key")


def _with_full_hash(texts: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Replace `text` with `digest`: its SHA-256 hash for duplicate candidates, and null for other rows."""
    digest = F.when(F.col("_likely"), F.unhex(F.sha2(normalized(F.col("text")), 256)))
    return (
        with_likely_match(texts, candidate_keys)
        .withColumn("digest", digest)
        .drop("text", "_likely")
    )


def _mark_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    texts = docs.select(
        column(id_column).alias("id"),
        row_key(id_column, text_column).alias("row_key"),
        sanitize_text(text_column).alias("text"),
        F.struct(*map(column, [id_column, *passthrough_columns])).alias("carried"),
    )
    hashed = materialized(
        _with_full_hash(texts, _find_candidate_keys(texts)), "digests"
    )
    unique_docs = hashed.where("digest IS NULL").selectExpr(
        "*", "1L AS group_size", "id AS keep_id", "true AS kept"
    )
    return unique_docs.unionByName(
        mark_group_representative(hashed.where("digest IS NOT NULL"), "digest")
    )


def find_exact_duplicates(
    docs: DataFrame,
    passthrough_columns: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, its duplicate group's `keep_id` and `group_size`, `kept` and `passthrough_columns`.

    Texts of any length are duplicates if their `normalized` forms are identical; null is treated as empty.
    The smallest id in each group is kept, and a null id only if the group has no other. Repeated rows
    all count towards `group_size` and get the same `kept` value. Empty input gives an empty result.
    """
    doc_id, *passthrough_fields = (
        F.col("carried")[name].alias(name) for name in [id_column, *passthrough_columns]
    )
    return _mark_duplicates(docs, id_column, text_column, passthrough_columns).select(
        doc_id, "keep_id", "group_size", "kept", *passthrough_fields
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns. A repeated row is returned once."""
    return filter_kept_rows(
        docs,
        row_key(id_column, text_column),
        _mark_duplicates(docs, id_column, text_column),
    )
