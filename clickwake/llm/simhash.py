"""Group near-duplicate documents by SimHash, using deletion-variant signatures to find candidate pairs.

If fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment differs
in at most one bit. Each segment is therefore indexed once per bit, with a wildcard in that position.
An equi-join on these variants yields candidate pairs, which are verified on the full fingerprints.

A large group of near-duplicates creates hot buckets (segment values shared by many fingerprints),
where that join would be quadratic. Those fingerprints are linked by a separate exact method whose
cost is linear in their number.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.llm.components import connected_components
from clickwake.llm.rows import (
    column,
    filter_kept_rows,
    row_key,
    sanitize_text,
    mark_group_representative,
)
from clickwake.llm.workers import make_row_udf
from clickwake.plans.groups import join_lookup_table, shuffled, with_group_stats
from clickwake.plans.reuse import materialized

FINGERPRINT_BITS = 64
# A segment shared by more distinct fingerprints than this is a hot bucket. This affects the plan, never the result.
MAX_BUCKET_SIZE = 32
SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingles of `shingle_words` words hashed with `seed`, matched within Hamming distance `max_distance`."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "a shingle needs a word, and the distance must be from 0 to 4 bits"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes, as a signed integer.

        The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
        `shingle_words` words forms a single shingle, and one with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(
                    itertools.islice(words, offset, None)
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(self.seed))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while digests := b"".join(itertools.islice(hashes, SHINGLE_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(digests, np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
            signed=True,
        )

    @property
    def segment_bits(self) -> int:
        """Segment width, capped at half a fingerprint so a segment, its index and its wildcard position fit in one long."""
        return -(-FINGERPRINT_BITS // max(self.max_distance // 2 + 1, 2))


def _explode_segments(fingerprints: DataFrame, width: int) -> DataFrame:
    """Explode each fingerprint into one row per `segment`, encoded as the segment index followed by its bits."""
    segments = (
        F.shiftrightunsigned("fingerprint", start)
        .bitwiseAND((1 << width) - 1)
        .bitwiseOR(index << width)
        for index, start in enumerate(range(0, FINGERPRINT_BITS, width))
    )
    return fingerprints.select(
        "fingerprint", F.explode(F.array(*segments)).alias("segment")
    )


def _explode_wildcard_variants(
    entries: DataFrame, width: int, masked_bit: int, alias: str
) -> DataFrame:
    """Build one side of the candidate join: variant 0, plus the variants whose wildcard covers a bit equal to `masked_bit`.

    Segments that differ in one bit match on that bit's variant. Equal segments match only on
    variant 0, instead of once per bit.
    """
    return (
        entries.withColumn("wildcard", F.expr(f"explode(sequence(0, {width - 1}))"))
        .where(f"wildcard = 0 OR getbit(segment, wildcard) = {masked_bit}")
        .selectExpr(
            f"(segment | shiftleft(1L, wildcard)) * {FINGERPRINT_BITS} + wildcard AS variant",
            f"fingerprint AS {alias}",
        )
    )


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance`, without pairwise comparison.

    Two fingerprints are within `max_distance` if and only if they share a midpoint in Hamming space.
    Every fingerprint that probes a midpoint is within `max_distance` of its representative, the
    smallest fingerprint at most half that distance from the midpoint. Group size is bounded by
    the number of bit-flip masks, which is 65 for a distance of 2.
    """
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for flipped_bits in itertools.combinations(range(FINGERPRINT_BITS), num_flips)
    ]
    probes = fingerprints.withColumn(
        "move", F.explode(F.lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    representative = F.min(
        F.when(F.bit_count("move") <= max_distance // 2, F.col("fingerprint"))
    )
    members = F.collect_list("fingerprint")
    midpoints = probes.groupBy(F.expr("fingerprint ^ move")).agg(
        representative.alias("a"), members.alias("met")
    )
    return midpoints.where("a IS NOT NULL").select(
        "a", F.explode(F.array_remove("met", F.col("a"))).alias("b")
    )


def link_fingerprints(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return enough edges (`a`, `b`) between distinct `fingerprint` values to connect every pair within `max_distance`."""
    width = simhash.segment_bits
    segments = materialized(
        with_group_stats(
            _explode_segments(fingerprints, width), ["segment"], "fingerprint"
        ),
        "segments",
    )
    hot_segments = segments.where(F.col("group_size") > MAX_BUCKET_SIZE)
    # Index each hot bucket once, with a null fingerprint, to find the fingerprints in neighbouring buckets.
    entries = segments.where(F.col("group_size") <= MAX_BUCKET_SIZE).unionByName(
        hot_segments.select("segment").distinct(), allowMissingColumns=True
    )
    matches = _explode_wildcard_variants(entries, width, 0, "a").join(
        shuffled(_explode_wildcard_variants(entries, width, 1, "b")), "variant"
    )
    distance_filter = (
        f"coalesce(bit_count(a ^ b) BETWEEN 1 AND {simhash.max_distance}, true)"
    )
    matches = materialized(matches.where(distance_filter).select("a", "b"), "matches")
    hot_neighbours = matches.where("isnull(a) != isnull(b)").select(
        F.coalesce("a", "b")
    )
    hot_fingerprints = (
        hot_segments.select("fingerprint").union(hot_neighbours).distinct()
    )
    return matches.dropna().union(
        _link_by_midpoint(hot_fingerprints, simhash.max_distance)
    )


def _mark_duplicates(
    docs: DataFrame, simhash: SimHash, id_column: str, text_column: str
) -> DataFrame:
    fingerprint_udf = make_row_udf(docs.sparkSession, simhash.fingerprint, "BIGINT")
    fingerprints = docs.select(
        column(id_column).alias("id"),
        row_key(id_column, text_column).alias("row_key"),
        fingerprint_udf(sanitize_text(text_column).cast("binary")).alias("fingerprint"),
    )
    fingerprints = materialized(fingerprints, "fingerprints")
    roots = connected_components(
        link_fingerprints(fingerprints.select("fingerprint").distinct(), simhash)
    )
    with_roots = join_lookup_table(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "row_key",
    )
    return mark_group_representative(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "root"
    )


def find_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, hex `fingerprint`, `component_id`, `component_size` and `kept`.

    Rows are grouped into connected components of near-duplicates. The smallest id, nulls last, is
    the component id and marks the row to keep. Texts are never truncated. Null and empty texts
    have fingerprint zero and are matched like any other. Duplicate rows all count towards the
    component size and share the same `kept` value. Empty input returns an empty DataFrame.
    """
    return _mark_duplicates(docs, simhash, id_column, text_column).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("keep_id").alias("component_id"),
        F.col("group_size").alias("component_size"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, with all its columns. Duplicate rows are returned once."""
    return filter_kept_rows(
        docs,
        row_key(id_column, text_column),
        _mark_duplicates(docs, simhash, id_column, text_column),
    )
