"""Turn raw documents into token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes `(spark, docs_df, sf_dir)`. Its output is materialized as Parquet under
`spark.checkpoint.dir` and read by the next stage, so losing an executor never recomputes an earlier one.

Null texts are treated as empty: one of them survives deduplication, and mixing drops texts with no
words. Duplicate rows are reduced to one, and mixing then upsamples documents under their original ids.
Null ids, sources and other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwake.llm import queries
from clickwake.llm.exact_dedup import drop_exact_duplicates
from clickwake.llm.mixing import mix_sources
from clickwake.llm.simhash import drop_near_duplicates
from clickwake.llm.toxicity import drop_toxic
from clickwake.plans.reuse import materialized


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs_df, queries.toxicity_model(spark, sf_dir), queries.SCORE_THRESHOLD
    )


def remove_exact_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs_df)


def remove_near_copies(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs_df, queries.NEAR_DEDUP_SIMHASH)


def mix(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, using each document at most twice."""
    return mix_sources(docs_df, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add a digest of the decoded text for verifying the token ids."""
    return queries.tokenize_with_digests(docs_df)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokenized corpus."""
    docs_df = queries.read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialized(stage(spark, docs_df, sf_dir), name)
    return docs_df
