"""Score text quality with a Naive Bayes SVM (NBSVM; Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented by binary word n-gram and word-shape n-gram features. Each feature is
scaled by its log-count ratio between the classes, and a linear hinge-loss model is fitted by dual
coordinate descent (Hsieh et al., 2008). Probabilities are calibrated on cross-validated margins.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwake.llm.labelled import sample_labelled_docs, sigmoid
from clickwake.llm.rows import sanitize_text
from clickwake.llm.workers import MemoCache, make_row_udf

FEATURE_BITS = 20
WORD_GRAMS, SHAPE_GRAMS = 2, 3
MAX_TRAINING_ROWS = 8_000
NUM_FOLDS = 4
MAX_EPOCHS, TOLERANCE = 40, 0.05
# Fibonacci hashing multiplier: an odd constant whose multiples spread evenly over 64 bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def _hash_word_and_shape(word: str) -> int:
    """Hash the lowercased word into the high 32 bits and its shape, such as `Aa,` or `A!!`, into the low 32 bits."""
    case = "A" if word.isupper() else "Aa" if word[0].isupper() else "a"
    shape = case if word.isalpha() else DIGITS.sub("0", LETTERS.sub(case, word))
    return zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape.encode())


WORD_HASH_CACHE = MemoCache(_hash_word_and_shape, 300_000)


def indicators(text: str) -> np.ndarray:
    """Return a text's distinct hashed n-grams. Shape features also encode a log-bucketed count of consecutive repeats."""
    words = text.split()
    word_hashes = np.fromiter(
        map(WORD_HASH_CACHE.__getitem__, words), np.uint64, len(words)
    )
    positions = np.arange(len(word_hashes))
    run_starts = np.maximum.accumulate(
        np.where(word_hashes == np.roll(word_hashes, 1), 0, positions)
    )
    repeat_buckets = np.frexp(positions - run_starts)[1].astype(np.uint64)
    ngram_hashes = []
    for unigrams, max_n in (
        (word_hashes >> 32, WORD_GRAMS),
        (word_hashes & 0xFFFFFFFF | repeat_buckets + 1 << 32, SHAPE_GRAMS),
    ):
        ngram_hashes.append(unigrams * HASH_MULTIPLIER)
        for offset in range(1, max_n):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + unigrams[offset:]) * HASH_MULTIPLIER
            )
    features = np.sort(
        (np.concatenate(ngram_hashes) >> 64 - FEATURE_BITS).astype(np.int32)
    )
    return features[np.diff(features, prepend=-1) != 0]


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier whose logit is `bias` plus the sum of `weights` over a text's active features."""

    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        return float(
            sigmoid(self.bias + self.weights[indicators(text)].sum(dtype=np.float64))
        )


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's document frequency in the positive class to that in the negative class.

    Both relative frequencies get the same additive smoothing, so rare features stay near zero
    regardless of class imbalance.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    negative_freq, positive_freq = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(positive_freq / negative_freq)


def fit_linear_svm(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on features scaled by `ratios`, and return weights and a bias that apply to unscaled features.

    Each step solves the dual problem exactly for one row's dual variable, clipped to [0, `cost`].
    """
    squared_ratios = ratios**2
    signs = 2.0 * labels - 1
    hessian_diag = [squared_ratios[features].sum() + 1 for features in rows]
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_update = 0.0
        for i in rng.permutation(len(rows)):
            features = rows[i]
            gradient = signs[i] * (weights[features].sum() + bias) - 1
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[features] += step * signs[i] * squared_ratios[features]
                bias += step * signs[i]
                max_update = max(max_update, abs(step) * hessian_diag[i])
        if max_update < TOLERANCE:
            break
    return weights, bias


def _fit_fold(examples: pa.Table, cost: float) -> pa.Table:
    """Hold out one fold, fit on the rest and return its margins. Fold `NUM_FOLDS` fits all rows for the final weights."""
    fold = examples["fold"][0].as_py()
    draws = examples["draw"].to_numpy()
    order = np.argsort(draws)
    rows = [examples["features"][i].values.to_numpy() for i in order]
    labels = examples["label"].to_numpy()[order]
    holdout_mask = draws[order] % NUM_FOLDS == fold
    train_data = [
        features for features, held_out in zip(rows, holdout_mask) if not held_out
    ], labels[~holdout_mask]
    weights, bias = fit_linear_svm(*train_data, log_count_ratios(*train_data), cost)
    margins = np.array(
        [
            weights[features].sum() + bias
            for features, held_out in zip(rows, holdout_mask)
            if held_out
        ],
        np.float64,
    )
    final_weights = weights if fold == NUM_FOLDS else weights[:0]
    result = {
        "fold": fold,
        "margins": margins,
        "labels": labels[holdout_mask],
        "weights": final_weights,
        "bias": bias,
    }
    return pa.Table.from_pylist([result])


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, using Newton steps with a fixed upper bound on the Hessian."""
    targets = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    scaled_pinv = 4 * np.linalg.pinv(design_matrix)
    for _ in range(1000):
        coefficients -= scaled_pinv @ (sigmoid(design_matrix @ coefficients) - targets)
    return coefficients


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on at most `max_rows` untruncated texts from `sample_labelled_docs`, fitting the folds in parallel.

    With single-class labels, every text is predicted as that class. With no labels, every text scores 0.5.
    """
    sample = sample_labelled_docs(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    features = make_row_udf(docs.sparkSession, indicators, "ARRAY<INT>")("text")
    examples = sample.select("draw", "label", features.alias("features"))
    fold_examples = examples.withColumn(
        "fold", F.explode(F.lit(list(range(NUM_FOLDS + 1))))
    ).repartitionById(NUM_FOLDS + 1, "fold")
    schema = "fold BIGINT, margins ARRAY<DOUBLE>, labels ARRAY<INT>, weights ARRAY<DOUBLE>, bias DOUBLE"
    results = (
        fold_examples.groupBy("fold")
        .applyInArrow(lambda table: _fit_fold(table, cost), schema)
        .toArrow()
        .sort_by("fold")
    )
    if not results.num_rows:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    margins, true_labels, weights = (
        pc.list_flatten(results[name]).to_numpy()
        for name in ("margins", "labels", "weights")
    )
    slope, intercept = _fit_platt_scaling(margins, true_labels)
    return QualityModel(
        (slope * weights).astype(np.float32),
        slope * results["bias"][-1].as_py() + intercept,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the probability that each untruncated text is high quality, overwriting any existing `score_column`.

    Null and empty texts get the model's bias-only score. Rows are scored independently, so
    duplicates and nulls in other columns are allowed. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_row_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.probability(text),
        "DOUBLE",
    )
    return docs.withColumn(score_column, score_udf(sanitize_text(text_column)))
