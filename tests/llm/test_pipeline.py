"""Tests for the corpus pipeline. The injected duplicates and toxic text are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from clickwake.llm import bpe
from clickwake.plans import groups
from clickwake.plans.reuse import materialized
from tests.llm.support import DOC_COLUMNS, create_documents_df, prose
from tests.llm.test_classifiers import LABEL_COLUMNS, generate_labeled_corpus
from tests.support import to_multiset, write_stream_file, get_executed_plan

COLUMNS = f"{DOC_COLUMNS}, source STRING"


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer_dir):
    (labeled_rows, labels), long_text = generate_labeled_corpus(400), prose(
        random.Random(5), 20_000
    )
    injected_rows = [
        (1000, long_text),
        (1001, long_text.replace(" ", "\n")),
        (1002, f"{long_text} more"),
        (1003, f"{long_text} dolt"),
    ]
    injected_rows += [
        (1004, None),
        (1005, ""),
        (1006, " "),
        (None, "a text without an id"),
        labeled_rows[1],
    ]
    rows = [
        (*row, ["web", "books", None][i % 3])
        for i, row in enumerate(labeled_rows + injected_rows)
    ]
    write_stream_file(tmp_path / "documents.parquet", rows, COLUMNS)
    write_stream_file(tmp_path / "labels.parquet", labels, LABEL_COLUMNS)

    docs_df, ids_by_stage = create_documents_df(spark, rows, COLUMNS), [
        Counter(row[0] for row in rows)
    ]
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialized(stage(spark, docs_df, str(tmp_path)), name)
        assert (
            name == "bpe"
            or result_df.dtypes == docs_df.dtypes
            and set(to_multiset(result_df)) <= set(to_multiset(docs_df))
        )
        docs_df = result_df
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    (
        input_ids,
        non_toxic_ids,
        exact_dedup_ids,
        near_dedup_ids,
        mixed_ids,
        encoded_ids,
    ) = ids_by_stage
    assert input_ids - non_toxic_ids == Counter([*range(0, 400, 5), 1003])
    assert non_toxic_ids - exact_dedup_ids == Counter([1, 1001, 1005])
    assert exact_dedup_ids - near_dedup_ids == Counter([1002, 1006])
    assert set(mixed_ids.values()) == {1, 2} and 1004 not in mixed_ids
    assert encoded_ids == mixed_ids
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids")
    ) == to_multiset(docs_df.drop("token_ids"))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_copies, corpus_pipeline.mix]
)
def test_skips_broadcast_join_when_measured_size_exceeds_threshold(
    spark, tmp_path, monkeypatch, written_plans, stage
):
    rng = random.Random(7)
    rows = [
        (doc_id, prose(rng, 20), ["web", "books", None][doc_id % 3])
        for doc_id in range(60)
    ]
    write_stream_file(
        tmp_path / "documents.parquet",
        [*rows, rows[0], (100, rows[1][1].upper(), "web")],
        COLUMNS,
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    expected = to_multiset(stage(spark, docs_df, str(tmp_path)))

    written_plans.clear()
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", -1)
    result_df = stage(spark, docs_df, str(tmp_path))
    assert to_multiset(result_df) == expected
    plan_lines = "\n".join([*written_plans, get_executed_plan(result_df)]).splitlines()
    # Allow the join that ranks sources: it broadcasts one row per partition, regardless of the source count.
    assert [
        line
        for line in plan_lines
        if "BroadcastHashJoin" in line and "[_range#" not in line
    ] == []


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir):
    write_stream_file(tmp_path / "documents.parquet", [], COLUMNS)
    write_stream_file(tmp_path / "labels.parquet", [], LABEL_COLUMNS)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_readme_example_runs_end_to_end(spark, tmp_path, tokenizer_dir):
    write_stream_file(
        tmp_path / "documents.parquet",
        [(doc_id, "ask jo@example.com", "books") for doc_id in (1, 2)],
        COLUMNS,
    )
    example = (
        Path(bpe.__file__)
        .with_name("README.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0]
    )
    exec(
        example,
        {
            "spark": spark,
            "root": tmp_path,
            "tokenizer_file": tokenizer_dir / "byte_bpe_50k.json",
        },
    )
    decoded_df = bpe.decode(
        spark.read.parquet(f"{tmp_path}/tokens"),
        bpe.Vocabulary(tokenizer_dir / "byte_bpe_50k.json"),
    )
    assert to_multiset(decoded_df) == Counter([(1, "ask [email]")])
