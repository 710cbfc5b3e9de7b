"""Synthetic click data for demos and load tests.

Each click is a deterministic function of the seed and its id, so tasks can generate clicks in parallel,
a retried task produces the same rows, and multiple sinks of one stream receive the same data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The users and pages of the demo shop.
USERS = ("Mary", "Alice", "Bob", "Cary")
URLS = ("./home", "./cart", "./fav", "./prod?id=100", "./prod?id=10")


def _uniform_choice(values: Sequence[str], salt: str) -> Column:
    hash_expr = f"CAST(conv(left(md5(concat('{salt}:', id)), 8), 16, 10) AS BIGINT)"
    return F.lit(list(values))[F.expr(f"{hash_expr} % {len(values)}")]


def generate_clicks_for_ids(
    ids_df: DataFrame,
    seed: int = 0,
    users: Sequence[str] = USERS,
    urls: Sequence[str] = URLS,
) -> DataFrame:
    """Generate a click `(username, url, id)` for each row of a batch or streaming DataFrame with an `id` column."""
    return ids_df.select(
        _uniform_choice(users, f"{seed:d}:user").alias("username"),
        _uniform_choice(urls, f"{seed:d}:url").alias("url"),
        "id",
    )


def generate_clicks(spark: SparkSession, num_rows: int, seed: int = 0) -> DataFrame:
    """Generate a DataFrame of clicks with ids from 1 to `num_rows`."""
    return generate_clicks_for_ids(spark.range(1, num_rows + 1), seed)


def generate_click_stream(
    spark: SparkSession, rows_per_batch: int = 1, seed: int = 0
) -> DataFrame:
    """Generate an unbounded stream of clicks with ids starting at 1. The trigger interval controls the rate."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
    )
    return generate_clicks_for_ids(rate_df.selectExpr("value + 1 AS id"), seed)
