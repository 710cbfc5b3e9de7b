from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from clickwake.llm import mixing
from clickwake.llm.mixing import MixConfig, mix_sources, plan_mix
from clickwake.llm.queries import MIX_CONFIG, source_mix
from tests.llm.support import DOC_COLUMNS, create_documents_df, read_sample_rows
from tests.support import to_multiset, get_executed_plan

COLUMNS = f"{DOC_COLUMNS}, source STRING"
SOURCES = ["hot"] * 5 + [None, "", "B", "a", "src10", "src2", "￮", "\U0001f600"]


def generate_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (doc_id, "w\xa0w\t" * rng.choice([0, 1, 3, 20, 60]), rng.choice(SOURCES))
        for doc_id in range(400)
    ]
    return [
        *rows,
        (-1, None, "only empty"),
        (-2, "long " * 50_000, "a"),
        (None, "no id", "hot"),
    ]


def compute_exact_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while capped_sources := [
        source
        for source in weights
        if remaining_budget * weights[source] / sum(weights.values())
        > 2 * source_sizes[source]
    ]:
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * source_sizes[source],
                remaining_budget - 2 * source_sizes[source],
            )
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan_df, rows):
    doc_sizes = {
        doc_id: len(re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text, _ in rows
    }
    ids_by_source = {
        source: [doc_id for doc_id, _, doc_source in rows if doc_source == source]
        for source in {row[2] for row in rows}
    }
    source_sizes = {
        source: sum(map(doc_sizes.get, ids)) for source, ids in ids_by_source.items()
    }
    plan_by_id = {row.doc_id: row for row in plan_df.collect()}
    assert {doc_id: row.size for doc_id, row in plan_by_id.items()} == doc_sizes
    for source, target in compute_exact_targets(source_sizes).items():
        source_rows = [plan_by_id[doc_id] for doc_id in ids_by_source[source]]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size <= 2 * row.size for row in source_rows
        )
        assert all(
            (
                abs(row.copies - target / source_sizes[source]) < 1
                if row.size
                else row.copies == 0
            )
            for row in source_rows
        )


def test_small_fan_in_meets_targets_within_half_a_document(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    assert_meets_targets(
        plan_mix(
            create_documents_df(spark, generate_edge_case_rows(), COLUMNS), MIX_CONFIG
        ),
        generate_edge_case_rows(),
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, generate_edge_case_rows() + [(900, "the same row", "hot")] * 3, COLUMNS
    )
    expected_copies = Counter(
        (row.doc_id,)
        for row in plan_mix(docs_df.coalesce(1), MIX_CONFIG).collect()
        for _ in range(row.copies)
    )
    mixed_df = mix_sources(docs_df.repartition(7), MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns and set(to_multiset(mixed_df)) <= set(
        to_multiset(docs_df)
    )
    assert to_multiset(mixed_df.select("doc_id")) == expected_copies


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [
        (doc_id, "w " * (1 if doc_id % 2 else 30), "web") for doc_id in range(4000)
    ] + [(-1, "unwanted", None)]
    plan_df = plan_mix(
        create_documents_df(spark, rows, COLUMNS), MixConfig({"web": 0.1}, budget=0.3)
    )
    sampling_rates = dict(
        plan_df.where("doc_id >= 0").groupBy("size").avg("copies").collect()
    )
    assert sampling_rates == pytest.approx({1: 0.3, 30: 0.3}, abs=0.035)
    assert plan_df.where("doc_id < 0").first().copies == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert (
        mix_sources(create_documents_df(spark, rows, COLUMNS), MIX_CONFIG).count() == 0
    )


def test_config_rejects_empty_or_negative_weights():
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            MixConfig(weights)


def test_sample_meets_targets_without_python_udfs(spark, sample_dir, written_plans):
    plan_df = source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*written_plans, get_executed_plan(plan_df)])
    )
    assert_meets_targets(
        plan_df, read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
