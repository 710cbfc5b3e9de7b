"""Tests for the toxicity and quality classifiers. The toxic and low-quality examples here are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from clickwake.llm.labelled import sample_labelled_docs, sigmoid
from clickwake.llm.quality import (
    fit_linear_svm,
    fit_quality,
    log_count_ratios,
    score_quality,
)
from clickwake.llm.queries import quality_scores, toxicity_scores
from clickwake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    extract_features,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import DOC_COLUMNS, create_documents_df, prose, read_sample_rows
from tests.support import to_multiset, write_stream_file

LABEL_COLUMNS = "doc_id BIGINT, quality INT, toxic INT"
CLASSIFIERS = {
    "toxic": (fit_toxicity, score_toxicity),
    "quality": (fit_quality, score_quality),
}
QUERIES = {"toxic": (toxicity_scores, 3, 1), "quality": (quality_scores, 4, 2)}


def generate_labeled_corpus(num_docs: int = 400) -> tuple[list[tuple], list[tuple]]:
    """Return documents and labels: 1 in 7 is low quality, 1 in 5 is toxic, and only toxic ones contain identity terms."""
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(num_docs):
        text = prose(rng, 40)
        is_toxic = doc_id % 5 == 0
        is_low_quality = doc_id % 7 == 0
        if is_toxic:
            text += f". {rng.choice(['gay', 'muslim'])} {rng.choice(['nitwit', 'dolt', 'dunce'])}."
        docs.append(
            (doc_id, text.upper().replace(" ", "!! ") if is_low_quality else text)
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return docs, labels


@pytest.fixture
def training(spark):
    docs, labels = generate_labeled_corpus()
    return create_documents_df(spark, docs), create_documents_df(
        spark, labels, LABEL_COLUMNS
    )


def test_counterfactual_penalty_lowers_scores_of_neutral_mentions_but_not_insults(
    training,
):
    baseline_model, debiased_model = (
        fit_toxicity(*training, fairness=fairness) for fairness in (0.0, 5.0)
    )
    neutral_mentions = ["My neighbour is gay.", "A Muslim doctor helped us."]
    assert min(map(baseline_model.probability, neutral_mentions)) > 0.7
    assert max(map(debiased_model.probability, neutral_mentions)) < 0.1
    assert (
        min(
            map(
                debiased_model.probability,
                ["You dolt!", "Christian NITWITS", "fine words " * 100_000 + "dunce"],
            )
        )
        > 0.7
    )


def test_flags_unseen_inflections_of_insult_but_not_compounds(spark):
    rng, docs = random.Random(2), []
    for doc_id in range(400):
        suffix = "".join(rng.choices("aeioklmn", k=6 if doc_id % 8 else 2))
        docs.append((doc_id, f"{prose(rng, 30)} dummkopf{suffix}"))
    labels = [(doc_id, 1, int(doc_id % 8 == 0)) for doc_id, _ in docs]
    model = fit_toxicity(
        create_documents_df(spark, docs),
        create_documents_df(spark, labels, LABEL_COLUMNS),
    )
    assert model.probability("Dummkopfzu") > 0.7
    assert model.probability("Dummkopfzuzuzu") < 0.1


@pytest.mark.parametrize(
    "text", ["", "s is bus", "Dolts, dolt and DOLTISH dolts?", "größte Übels _ 12345"]
)
def test_score_counts_each_feature_once(text):
    features = sorted(extract_features("a bus dolt doltery größer übel 12399"))
    model = ToxicityModel(
        {name: 0.01 * index for index, name in enumerate(features, 1)}, -1.0
    )
    logit = model.bias + sum(
        model.weights.get(name, 0) for name in extract_features(text)
    )
    assert model.probability(text) == pytest.approx(sigmoid(logit))


def test_drop_toxic_leaves_non_toxic_rows_unchanged(training):
    docs_df, labels_df = training
    assert to_multiset(
        drop_toxic(docs_df, fit_toxicity(docs_df, labels_df))
    ) == to_multiset(docs_df.where("doc_id % 5 > 0"))


def test_dual_coordinate_descent_finds_maximum_margin():
    features = [np.array(row) for row in ([0], [0, 2], [1], [1, 2])]
    labels = np.array([1, 1, 0, 0])
    ratios = log_count_ratios(features, labels)[:4]
    assert ratios == pytest.approx([np.log(3), -np.log(3), 0, 0])
    weights, bias = fit_linear_svm(features, labels, ratios, cost=10)
    assert [*weights, bias] == pytest.approx([1, -1, 0, 0, 0], abs=0.05)
    weights, _ = fit_linear_svm(features, labels, ratios, cost=0.01)
    assert weights == pytest.approx(0.02 * ratios * abs(ratios))


def test_sample_respects_row_limit_and_ignores_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_documents_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)],
        "doc_id BIGINT, x INT",
    )
    sample_dfs = (
        sample_labelled_docs(docs_df, labels_df, "x", max_rows, "doc_id", "text")
        for max_rows in (9, 1)
    )
    full_sample, limited_sample = (
        to_multiset(sample_df.select("text", "label")) for sample_df in sample_dfs
    )
    assert full_sample == {("b", 1): 1, ("", 0): 1}
    assert limited_sample < full_sample and limited_sample.total() == 1


@pytest.mark.parametrize("label", CLASSIFIERS)
@pytest.mark.parametrize("only_class", [None, 0, 1])
def test_scores_every_row_when_training_data_lacks_a_class(spark, label, only_class):
    fit, score = CLASSIFIERS[label]
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 200_000),
        (5, "\x00 😀"),
    ]
    docs_df = create_documents_df(spark, rows)
    model = fit(
        docs_df,
        create_documents_df(
            spark,
            [(doc_id, only_class, only_class) for doc_id in range(6)],
            LABEL_COLUMNS,
        ),
    )
    scored_df = score(docs_df, model)
    assert scored_df.columns == docs_df.columns
    signs = [
        np.sign(row.score - 0.5)
        for row in scored_df.select("score").collect()
        if 0 <= row.score <= 1
    ]
    assert signs == [{None: 0, 0: -1, 1: 1}[only_class]] * len(rows)
    assert score(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, label):
    (query, modulus, remainder), (docs, labels) = QUERIES[
        label
    ], generate_labeled_corpus(120)
    held_out_ids = {
        doc_id
        for doc_id, _ in docs
        if zlib.crc32(str(doc_id).encode()) % modulus == remainder
    }
    flipped_labels = [
        (doc_id, *(value ^ (doc_id in held_out_ids) for value in values))
        for doc_id, *values in labels
    ]
    results = []
    for name, label_rows in (("true", labels), ("flipped", flipped_labels)):
        write_stream_file(tmp_path / name / "documents.parquet", docs, DOC_COLUMNS)
        write_stream_file(tmp_path / name / "labels.parquet", label_rows, LABEL_COLUMNS)
        results.append(to_multiset(query(spark, str(tmp_path / name))))
    assert results[0] == results[1]
    assert {
        doc_id for doc_id, is_held_out, *_ in results[0] if is_held_out
    } == held_out_ids


@pytest.mark.parametrize(
    "label, least_balanced_accuracy", [("toxic", 0.85), ("quality", 0.95)]
)
def test_held_out_balanced_accuracy_on_sample_data(
    spark, sample_dir, label, least_balanced_accuracy
):
    scores = {row.doc_id: row for row in QUERIES[label][0](spark, sample_dir).collect()}
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels", "doc_id", label)
        if scores[row[0]].held_out
    ]
    recalls = [
        np.mean(
            [
                scores[doc_id].predicted == true_label
                for doc_id, true_label in labels
                if true_label == class_id
            ]
        )
        for class_id in (0, 1)
    ]
    assert np.mean(recalls) >= least_balanced_accuracy
