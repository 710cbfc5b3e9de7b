"""Table-backed streaming state for running totals and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.plans.reuse import cached
from clickwake.streaming.progress import BatchHandler, JobCheckpoint
from clickwake.tables import Batch, Relation


def sum_by_key(
    existing_df: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union both inputs and sum every non-key column by key."""
    sums = (F.sum(name).alias(name) for name in increments.columns if name not in key)
    return increments.unionByName(existing_df).groupBy(*key).agg(*sums)


def compute_updated_totals(totals: Relation, increments: DataFrame) -> DataFrame:
    """Return the stored totals plus `increments`, for only the keys in `increments`."""
    return sum_by_key(
        totals.lookup(increments.select(*totals.key)), increments, totals.key
    )


def build_replace_actions(keys_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Build merge actions that upsert `upserts_df` and delete the other keys in `keys_df`, which must be distinct."""
    deletes_df = keys_df.join(upserts_df, keys_df.columns, "left_anti").withColumn(
        "_deleted", F.lit(True)
    )
    return upserts_df.withColumn("_deleted", F.lit(False)).unionByName(
        deletes_df, allowMissingColumns=True
    )


def filter_unseen(
    candidates: DataFrame,
    batch_df: DataFrame,
    seen_table: Relation,
    id_cols: Sequence[str],
) -> DataFrame:
    """Return the `candidates`, a subset of `batch_df`, whose `id_cols` values are not yet in `seen_table`."""
    return candidates.join(
        seen_table.lookup(batch_df.select(*id_cols).distinct()),
        list(id_cols),
        "left_anti",
    )


def with_deduplication(
    handler: BatchHandler, id_cols: Sequence[str], checkpoint: JobCheckpoint
) -> BatchHandler:
    """Wrap a batch handler so that it receives each row once, no matter how often or late duplicates arrive.

    Spark's `dropDuplicates` would shuffle every duplicate and keep one state store entry per row
    indefinitely. Here duplicates are collapsed before the shuffle, and row IDs are stored in a
    compact Parquet table from which each batch reads only its own ID range.
    """

    def handle_new_rows(batch_df: DataFrame, batch: Batch) -> None:
        seen_table = checkpoint.state_table(
            "delivered", batch_df.select(*id_cols).schema
        )
        with cached(
            filter_unseen(batch_df.distinct(), batch_df, seen_table, id_cols)
        ) as new_df:
            handler(new_df, batch)
            seen_table.append(new_df, batch)

    return handle_new_rows
