"""Queries that run each operator with its production settings on a directory of `<table>.parquet` corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm import bpe
from clickwake.llm.exact_dedup import find_exact_duplicates, normalized
from clickwake.llm.html_text import extract_main_text
from clickwake.llm.mixing import MixConfig, plan_mix
from clickwake.llm.personal_data import PII_KINDS, find_personal_data
from clickwake.llm.quality import fit_quality, score_quality
from clickwake.llm.rows import sanitize_text
from clickwake.llm.simhash import SimHash, find_near_duplicates
from clickwake.llm.top_k import top_k_by_inner_product
from clickwake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from clickwake.llm.warc_reader import extract_header, read_indexes, read_records
from clickwake.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_packages
from clickwake.storage import Folder, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)
NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, max_distance=2, seed=42)
SCORE_THRESHOLD = 0.7
ROW_GROUP_BYTES = 128 << 20
LEAST_TASK_BYTES = 512 << 10
# Holdout sets: documents whose labels are excluded from each classifier's training data.
TOXICITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
QUALITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def _path(sf_dir: str, table: str) -> str:
    return f"{sf_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(_path(sf_dir, table))


def read_repartitioned(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file that would otherwise use one core."""
    df = read_table(spark, sf_dir, table)
    folder = Folder(spark, _path(sf_dir, table))
    if folder.is_single_file() and folder.size() <= ROW_GROUP_BYTES:
        return df.repartition(
            min(
                spark.sparkContext.defaultParallelism,
                folder.size() // LEAST_TASK_BYTES + 1,
            )
        )
    return df


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    vocabulary = bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenize_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    return tokenize_with_digests(
        read_repartitioned(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW same AS (PARTITION BY plain)
"""


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization, and flag the document to keep in each group."""
    digest = F.sha2(normalized(sanitize_text("text")), 256)
    return find_exact_duplicates(
        read_repartitioned(spark, sf_dir, "documents").withColumn(
            "text_sha256", digest
        ),
        ["text_sha256"],
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that its source reaches its target share of words."""
    return plan_mix(read_repartitioned(spark, sf_dir, "documents"), MIX_CONFIG)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        read_repartitioned(spark, sf_dir, "documents"), NEAR_DEDUP_SIMHASH
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII spans by kind, and list all spans, including obfuscated ones."""
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_repartitioned(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       IF(strlen(payload) >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       IF(strlen(payload) >= 100 AND page_id > first_id, first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
      FROM pages)
"""


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to ZIP-packaged WARC archives, read them back, and return each record's metadata."""
    packages = write_packages(
        read_table(spark, sf_dir, "pages"), new_scratch_path(spark, "archives")
    )
    is_response = F.col("record_type") == "response"
    declared_size = extract_header("http_head", "Content-Length").cast("long")
    declared_digest = F.substring_index(
        extract_header("warc_head", "WARC-Payload-Digest"), ":", -1
    )
    return read_records(read_indexes(packages)).select(
        extract_header("warc_head", PAGE_ID).cast("long").alias("page_id"),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        extract_header("warc_head", REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_repartitioned(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    labels = read_table(spark, sf_dir, "labels").where(f"NOT {TOXICITY_HOLDOUT_FILTER}")
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def _select_predictions(scored: DataFrame, holdout_filter: str) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        F.expr(holdout_filter).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels, and score every document."""
    scored = score_toxicity(
        read_repartitioned(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return _select_predictions(scored, TOXICITY_HOLDOUT_FILTER)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier on three quarters of the labels, and score every document."""
    labels = read_table(spark, sf_dir, "labels").where(f"NOT {QUALITY_HOLDOUT_FILTER}")
    model = fit_quality(read_table(spark, sf_dir, "documents"), labels)
    return _select_predictions(
        score_quality(read_repartitioned(spark, sf_dir, "documents"), model),
        QUALITY_HOLDOUT_FILTER,
    )


NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM quantised asked JOIN quantised found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_k_by_inner_product(
        vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256
    )
