"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Vectors are quantised to integers. Each block of rows stores one bitmap per bit of each dimension.
A query shifts and adds these bitmaps with full adders, producing the bit slices of every row's score
at 64 rows per machine word. The top rows are then selected from the most significant slice down.
Spark builds each block's index once, cogroups it with each query block, and merges the per-block top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickwake.llm.rows import column
from clickwake.llm.workers import prepare_workers

INDEX_SCHEMA = "block BIGINT, ids ARRAY<BIGINT>, floors ARRAY<BIGINT>, slices BINARY"
HIT_SCHEMA = "query_id BIGINT, id BIGINT, score BIGINT"
VALUES_PER_BLOCK = 1 << 20
# A query block holds a quarter as many values (about as many bytes), unless smaller blocks improve parallelism.
QUERY_SHARE, FEWEST_QUERIES = 4, 64
MAX_TASKS = 200_000
# Queries are scored in batches, sized so their bitmaps for one bit position total about this many 64-bit words.
BITMAP_WORDS_PER_BATCH = 1 << 18
LARGEST_VALUE = 1 << 61
LARGEST_SCORE = (1 << 63) - 1
ALL_ROWS_MASK = ~np.uint64(0)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into bitmaps, zero-padded to whole 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _carry_save_add(operands: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of the same bit position, three at a time, returning the sum bitmap and carries for the next position."""
    carries = []
    while len(operands) > 2:
        num_triples, remainder = divmod(len(operands), 3)
        a = operands[remainder : remainder + num_triples]
        b = operands[remainder + num_triples : -num_triples]
        c = operands[-num_triples:]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        carries.append(carry)
        operands = operands[: remainder + num_triples]
    if len(operands) == 2:
        return operands[0] ^ operands[1], [*carries, operands[:1] & operands[1:]]
    return operands[0], carries


@dataclass(frozen=True)
class BitSlicedIndex:
    """Index of rows sorted by `ids`. `slices[dim, bit]` is the bitmap of rows with that bit set in `value - floors[dim]`."""

    ids: np.ndarray
    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> BitSlicedIndex:
        order = np.argsort(ids, kind="stable")
        floors = values.min(axis=0)
        deltas = (values[order] - floors).T
        bits = range(max(int(deltas.max()).bit_length(), 1))
        return cls(
            ids[order],
            floors,
            np.stack([_pack_bitmaps(deltas & 1 << bit != 0) for bit in bits], axis=1),
        )

    def _score_slices(self, bitmaps: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the bit slices of every row's score, minus a per-query offset, indexed by `[bit, query]`.

        Each set bit of a query weight adds that dimension's slices, shifted. A negative weight adds their
        complements instead. `bitmaps` holds the slices, their complements, and zeros for padding.
        """
        num_dims, num_bits, _ = self.slices.shape
        slice_starts = (np.arange(num_dims) + num_dims * (queries < 0)) * num_bits
        addends = []
        for shift in range(max(int(np.abs(queries).max()).bit_length(), 1)):
            is_bit_set = np.abs(queries) >> shift & 1
            padded_starts = np.sort(
                np.where(is_bit_set, slice_starts, 2 * num_dims * num_bits), axis=1
            )
            addends.append(padded_starts[:, : max(is_bit_set.sum(axis=1).max(), 1)].T)
        score_slices, carries = [], []
        while True:
            position = len(score_slices)
            active_addends = [
                (position - shift, starts)
                for shift, starts in enumerate(addends)
                if 0 <= position - shift < num_bits
            ]
            operands = [bitmaps[starts + bit] for bit, starts in active_addends]
            if not operands and not carries:
                return np.stack(score_slices)
            sum_slice, carries = _carry_save_add(np.concatenate(operands + carries))
            score_slices.append(sum_slice.copy())

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[int, int, int]]:
        """Return (query id, row id, score) for each query's top k rows, excluding rows with the query's own id."""
        num_dims, num_bits, num_words = self.slices.shape
        bitmaps = np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:1])]
        ).reshape(-1, num_words)
        hits = []
        batch_size = max(BITMAP_WORDS_PER_BATCH // (4 * num_dims * num_words), 1)
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            weights = queries[start : start + batch_size]
            score_slices = self._score_slices(bitmaps, weights)
            tied = _pack_bitmaps(self.ids != batch_ids[:, None])
            selected = np.zeros_like(tied)
            for score_slice in score_slices[::-1]:
                candidates = selected | tied & score_slice
                within_k_mask = (
                    np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
                ) * ALL_ROWS_MASK
                selected |= candidates & within_k_mask
                tied &= score_slice ^ within_k_mask
            bigint_weights = weights.astype(object)
            offsets = bigint_weights @ self.floors.astype(object) + np.minimum(
                bigint_weights, 0
            ).sum(axis=1) * ((1 << num_bits) - 1)
            for i, (query_id, offset) in enumerate(zip(batch_ids, offsets)):
                # The remaining tied rows share the cutoff score. Rows are sorted by id, so the smallest ids win ties.
                for row in np.concatenate(
                    [_bitmap_to_indices(selected[i]), _bitmap_to_indices(tied[i])]
                )[:k].tolist():
                    score_bytes = np.packbits(
                        score_slices[:, i, row // 64] >> row % 64 & 1, bitorder="little"
                    )
                    score = offset + int.from_bytes(score_bytes.tobytes(), "little")
                    hits.append(
                        (
                            query_id,
                            self.ids[row],
                            max(min(score, LARGEST_SCORE), -LARGEST_SCORE),
                        )
                    )
        return hits


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    vectors = table["values"].combine_chunks()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _build_block(table: pa.Table, num_dims: int) -> pa.Table:
    index = BitSlicedIndex.build(table["id"].to_numpy(), _to_matrix(table, num_dims))
    serialized = {
        "ids": index.ids,
        "floors": index.floors,
        "slices": index.slices.tobytes(),
    }
    return pa.Table.from_pylist([{"block": table["block"][0].as_py(), **serialized}])


def _search_block(index_table: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    hits = []
    if index_table.num_rows and queries.num_rows:
        ids, floors = (
            index_table[name][0].values.to_numpy() for name in ("ids", "floors")
        )
        shape = len(floors), -1, math.ceil(len(ids) / 64)
        slices = np.frombuffer(index_table["slices"][0].as_py(), np.uint64).reshape(
            shape
        )
        hits = BitSlicedIndex(ids, floors, slices).search(
            queries["id"].to_numpy(), _to_matrix(queries, len(floors)), k
        )
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 3).T), ["query_id", "id", "score"]
    )


def _quantise_vectors(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    vector = column(vector_column).cast("array<double>")
    is_valid = column(id_column).isNotNull() & F.forall(
        vector, lambda x: F.abs(x) < math.inf
    )
    bound = F.lit(float(LARGEST_VALUE))
    values = F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x * scale, bound), -bound))
    )
    return df.where(is_valid).select(
        column(id_column).cast("long").alias("id"), values.alias("values")
    )


def _contenders(vectors: DataFrame, k: int) -> DataFrame:
    """Cap duplicate rows at k copies to avoid skew: they hash to the same block, and at most k can appear in any top k."""
    copy_numbers = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    return (
        vectors.groupBy("id", "values")
        .count()
        .withColumn("count", copy_numbers)
        .drop("count")
    )


def _compute_block_counts(
    num_vectors: int, num_queries: int, num_dims: int, num_cores: int
) -> tuple[int, int]:
    """Return the number of vector blocks and the number of query blocks."""
    num_blocks = num_vectors * num_dims // VALUES_PER_BLOCK + 1
    min_query_blocks = min(3 * num_cores // num_blocks, num_queries // FEWEST_QUERIES)
    return num_blocks, max(
        QUERY_SHARE * num_queries * num_dims // VALUES_PER_BLOCK + 1, min_query_blocks
    )


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to k top-scoring vectors per query: `query_id`, 1-based `rank`, the vector's integer id and `score`.

    Each component x is quantised to floor(scale * x), and the score is the integer inner product. Ties
    go to the smaller id, and a query never matches its own id. Rows with a null id, a null vector, or a
    null or non-finite component are ignored. Shorter vectors are zero-padded. Components are clamped to
    +/-2^61 and scores to +/-(2^63 - 1). Duplicate vectors are all candidates; queries are deduplicated by
    id, keeping the lexicographically smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = _quantise_vectors(vectors, scale, id_column, vector_column)
    queries = (
        _quantise_vectors(queries, scale, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("values").alias("values"))
    )
    num_vectors, num_dims = vectors.select(
        F.count("*"), F.greatest(F.max(F.size("values")), F.lit(1))
    ).first()
    num_blocks, num_query_blocks = _compute_block_counts(
        num_vectors, queries.count(), num_dims, spark.sparkContext.defaultParallelism
    )

    def assign_blocks(df: DataFrame, block_column: str, block_count: int) -> DataFrame:
        return df.withColumn(
            block_column, F.pmod(F.xxhash64("id", "values"), F.lit(block_count))
        )

    def replicate_to_tiles(
        df: DataFrame, block_column: str, block_count: int
    ) -> GroupedData:
        replicated = df.withColumn(
            block_column, F.expr(f"explode(sequence(0L, {block_count - 1}))")
        )
        num_partitions = min(2 * num_blocks * num_query_blocks - 1, MAX_TASKS)
        return replicated.repartition(num_partitions, "block", "query_block").groupBy(
            "block", "query_block"
        )

    vector_blocks = assign_blocks(_contenders(vectors, k), "block", num_blocks).groupBy(
        "block"
    )
    index = vector_blocks.applyInArrow(
        lambda table: _build_block(table, num_dims), INDEX_SCHEMA
    )
    query_blocks = assign_blocks(
        queries.withColumn("values", F.slice("values", 1, num_dims)),
        "query_block",
        num_query_blocks,
    )
    tiles = replicate_to_tiles(index, "query_block", num_query_blocks).cogroup(
        replicate_to_tiles(query_blocks, "block", num_blocks)
    )
    hits = tiles.applyInArrow(
        lambda index_table, query_table: _search_block(index_table, query_table, k),
        HIT_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).where(F.col("rank") <= k)
