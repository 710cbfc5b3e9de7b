"""Skew-tolerant ordered window functions that spread hot keys across tasks.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices on the ordering column, and each slice becomes its own window partition. The state a slice
needs from other slices (their totals or boundary rows) is pre-aggregated into seed rows, which
are sorted into the slice and dropped afterwards. The rows are shuffled once and never joined,
and the result does not depend on the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickwake.functions.names import quoted
from clickwake.plans.reuse import materialized
from clickwake.session import get_shuffle_partitions

# Use several slices per shuffle partition to smooth out uneven hash distribution.
SLICES_PER_PARTITION = 4
MIN_SLICES, MAX_SLICES = 128, 10_000
# Rows sampled per slice to choose the split points. Affects balance only, never the result.
SAMPLES_PER_SLICE = 100
SAMPLE_TASKS = 4
# Up to this row count, sorting a micro-batch in one task is faster than sampling it.
FEW_ROWS = 10_000


@dataclass(frozen=True)
class KeyedOrder:
    """A per-key ordering on a numeric column whose values are unique within each key."""

    key: Sequence[str]
    order: str
    hot_hashes: Sequence[int] = ()
    cuts: Sequence[float] = ()

    @classmethod
    def balanced_for(
        cls, df: DataFrame, key: Sequence[str], order_col: str
    ) -> KeyedOrder:
        """Estimate the hot keys and quantile split points from a bounded-size sample.

        `df` only needs a distribution similar to that of the rows to be windowed, so pass the
        input from before any shuffle.
        """
        row_count = df.count()
        if row_count <= FEW_ROWS:
            return cls(key, order_col)
        num_slices = min(
            max(
                SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
                MIN_SLICES,
            ),
            MAX_SLICES,
        )
        sample_fraction = min(SAMPLES_PER_SLICE * num_slices / row_count, 1.0)
        sample = (
            df.select(*key, order_col)
            .sample(sample_fraction, seed=0)
            .repartition(SAMPLE_TASKS)
        )
        quantiles_sql = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
        sample_count, top_hashes, split_points = sample.selectExpr(
            "count(*)",
            f"approx_top_k({_key_hash_sql(key)}, {num_slices}, {8 * num_slices})",
            f"percentile_approx(CAST({quoted(order_col)} AS DOUBLE), array({quantiles_sql}), {8 * num_slices})",
        ).first()
        hot_hashes = [
            key_hash
            for key_hash, count in top_hashes
            if count * num_slices > sample_count
        ]
        return cls(key, order_col, hot_hashes, sorted(set(split_points or ())))

    def running_sums(self, df: DataFrame, **sum_cols: str) -> DataFrame:
        """For each `name=column`, add the column's per-key cumulative sum, including the current row."""
        sliced = self._sliced(df)
        if self._splits:
            preceding_window = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            slice_totals = self._hot_slices(sliced).agg(
                *(F.sum(name).alias(name) for name in sum_cols.values())
            )
            seed_rows = slice_totals.withColumns(
                {name: F.sum(name).over(preceding_window) for name in sum_cols.values()}
            )
            sliced = sliced.unionByName(seed_rows, allowMissingColumns=True)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return _drop_seed_rows(
            sliced.withColumns(
                {
                    alias: F.sum(name).over(running_window)
                    for alias, name in sum_cols.items()
                }
            )
        )

    def neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` (lag) and `following` (lead) structs holding the ordering column and `columns`.

        `previous` is null for a key's first row, and `following` is null for its last.
        """
        row_struct = F.struct(self.order, *columns)
        sliced = self._sliced(df)
        if self._splits:
            cross_slice_window = self._across_slices()
            boundary_rows = self._hot_slices(sliced).agg(
                F.min_by(row_struct, self.order).alias("first"),
                F.max_by(row_struct, self.order).alias("last"),
            )
            seed_rows = (
                boundary_rows.withColumn(
                    "adjacent",
                    F.array(
                        F.lag("last").over(cross_slice_window),
                        F.lead("first").over(cross_slice_window),
                    ),
                )
                .select(*self.key, "_slice", F.inline("adjacent"))
                .dropna(subset=[self.order])
            )
            sliced = sliced.unionByName(seed_rows, allowMissingColumns=True)
        slice_window = self._within_slice()
        return _drop_seed_rows(
            sliced.withColumns(
                {
                    "previous": F.lag(row_struct).over(slice_window),
                    "following": F.lead(row_struct).over(slice_window),
                }
            )
        )

    @property
    def _splits(self) -> bool:
        return bool(self.hot_hashes and self.cuts)

    @property
    def _is_hot(self) -> str:
        return f"{_key_hash_sql(self.key)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hot_hashes)})"

    def _sliced(self, df: DataFrame) -> DataFrame:
        if not self._splits:
            return df.selectExpr("*", "0 AS _slice", "true AS _real")
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.order,
            outputCol="_cut",
        )
        return bucketizer.transform(df).selectExpr(
            "* EXCEPT (_cut)",
            f"IF({self._is_hot}, coalesce(CAST(_cut AS INT), 0), 0) AS _slice",
            "true AS _real",
        )

    def _hot_slices(self, sliced: DataFrame):
        return sliced.where(self._is_hot).groupBy(*self.key, "_slice")

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy("_slice")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_slice").orderBy(self.order)


def with_global_rank(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a zero-based global `rank`. Only one summary row per range partition is shuffled to a single task."""
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialized(df.orderBy(*order_cols).withColumns(position_cols), "ranks")
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("held"), F.min("_place").alias("first")
    )
    offsets = partition_stats.selectExpr(
        "_range", "sum(held) OVER (ORDER BY _range) - held - first AS _shift"
    )
    return indexed.join(F.broadcast(offsets), "_range").select(
        *df.columns, F.expr("_place + _shift AS rank")
    )


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, key))})"


def _drop_seed_rows(df: DataFrame) -> DataFrame:
    return df.where("_real").drop("_slice", "_real")
