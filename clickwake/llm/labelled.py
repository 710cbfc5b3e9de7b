"""Shared helpers for the text classifiers: bounded sampling of labelled documents and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.llm.rows import column, sanitize_text


def sigmoid(logit: float | np.ndarray) -> float | np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `draw` (the id hash), `text` and `label` for up to `max_rows` labelled ids with the smallest hashes.

    Only the sampled ids are broadcast, and only their texts are shuffled. Null ids and labels other
    than 0 and 1 are ignored. Duplicate ids are collapsed to one row with the maximum label and text.
    """
    labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    valid_labels = (
        labels.where("label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(texts, "id", "left_semi")
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = texts.join(F.broadcast(sampled_labels), "id").repartition(
        num_partitions, "draw"
    )
    return sample.groupBy("draw", "label").agg(F.max("text").alias("text"))
