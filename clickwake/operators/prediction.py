"""Predict a user's next page from their current page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.functions.urls import strip_query_string
from clickwake.plans.ordered import KeyedOrder
from clickwake.plans.reuse import materialized


def _count_page_transitions(clicks: DataFrame) -> DataFrame:
    """Count transitions from `previous_page` to `page`, tagging each user's last one with `held_out_user`."""
    page_views = clicks.dropna(subset=["user_name", "url"]).select(
        "user_name", "seq", strip_query_string("url").alias("page")
    )
    transitions = KeyedOrder.balanced_for(page_views, ["user_name"], "seq").neighbours(
        page_views, "page"
    )
    held_out_user = F.expr(
        "IF(following IS NULL AND previous IS NOT NULL, user_name, NULL) AS held_out_user"
    )
    return transitions.groupBy(
        held_out_user, F.expr("previous.page AS previous_page"), "page"
    ).count()


def predict_last_clicks(clicks: DataFrame) -> DataFrame:
    """Train a first-order Markov model on all but each user's last click, then predict that click.

    Clicks are ordered by `seq`. The prediction is the page that most often follows the previous
    page, falling back to the most frequent page overall if the previous page has no known
    successor. Ties are broken by page in ascending order.
    """
    transitions = materialized(_count_page_transitions(clicks), "transitions")
    train_df = transitions.where("held_out_user IS NULL")
    most_frequent_page = F.expr("min(struct(-count, page)).page AS guess")
    fallback_page = (
        train_df.groupBy("page")
        .agg(F.sum("count").alias("count"))
        .agg(most_frequent_page)
        .first()
        .guess
    )
    # Materialize the model so Spark knows its size. It can then broadcast a small model, or
    # otherwise split join partitions that are skewed by a popular page.
    model = materialized(
        train_df.groupBy("previous_page").agg(most_frequent_page), "next-pages"
    )
    return (
        transitions.where("held_out_user IS NOT NULL")
        .join(model, "previous_page", "left")
        .select(
            F.col("held_out_user").alias("user_name"),
            "previous_page",
            F.col("page").alias("actual_page"),
            F.coalesce("guess", F.lit(fallback_page)).alias("predicted_page"),
        )
    )
