"""Data quality checks and page and user analytics on the collected clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwake.operators.integrity import find_counter_gaps, find_key_violations
from clickwake.operators.monitoring import users_per_url
from clickwake.operators.prediction import predict_last_clicks
from clickwake.operators.segments import segment_users
from clickwake.queries.shop import CLICK_KEY, ShopDataset

INVALID_IDS_SQL = """
SELECT record_id, count(*) AS row_count, count(DISTINCT {'user_name': user_name, 'url': url}) AS variants
FROM click_records GROUP BY record_id HAVING count(*) > 1 OR record_id IS NULL
"""
MISSING_ID_RANGES_SQL = """
SELECT run_id, earlier + 1 AS first_missing, id - 1 AS last_missing
FROM (SELECT run_id, id, lag(id) OVER (PARTITION BY run_id ORDER BY id) AS earlier
      FROM (SELECT DISTINCT run_id, id FROM click_events WHERE run_id IS NOT NULL AND id IS NOT NULL))
WHERE earlier + 1 < id
"""


def broken_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate IDs in the stored click table before using them as the replication key."""
    return find_key_violations(
        ShopDataset(spark, sf_dir).read("click_records"), CLICK_KEY
    )


def lost_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect clicks lost during ingestion from gaps in each producer run's ID sequence."""
    return find_counter_gaps(
        ShopDataset(spark, sf_dir).read("click_events"), "run_id", "id"
    )


def url_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the click count and approximate distinct user count for each URL."""
    return users_per_url(ShopDataset(spark, sf_dir).clicks())


def next_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a next-page prediction model and evaluate it on each user's last click."""
    return predict_last_clicks(ShopDataset(spark, sf_dir).clicks())


def user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users into four segments by their click distribution over the top ten pages."""
    return segment_users(ShopDataset(spark, sf_dir).clicks())
