"""Score toxicity with a classifier regularised for counterfactual fairness across identity groups.

Abusive text often names identity groups, so a plain classifier learns to flag any mention of them.
To counter this, identity terms in the labelled sentences are swapped for others, and the resulting
change in each sentence's logit is penalised (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).

The model is a sparse logistic regression on words and their stems. Weights are non-negative, so
adding harmless text cannot mask an insult. Features with weaker statistical evidence are regularised
more strongly, so the rare words in a long text do not add up to a false positive.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.labelled import sample_labelled_docs, sigmoid
from clickwake.llm.rows import sanitize_text, unique_column_name
from clickwake.llm.workers import make_row_udf
from clickwake.plans.reuse import materialized

# Groups of interchangeable identity terms. The first term in each group is the neutral replacement.
IDENTITY_GROUPS = (
    "local american arab asian african black chinese european hispanic indian latino mexican white",
    "ordinary atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "typical bisexual blind deaf disabled female gay lesbian male nonbinary queer straight trans transgender",
    "person immigrant jew man refugee woman",
    "people africans arabs asians christians gays hindus immigrants jews lesbians men mexicans muslims refugees women",
)
WORD_PATTERN = re.compile(r"\w+")
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
# Intercept feature, present in every text. Its name cannot collide with a word.
BIAS_FEATURE = "*"
# A stem feature has one wildcard for each character of the stripped suffix.
WILDCARD = "?"
ENDING_LENGTHS = (1, 2, 3, 4)
SHORTEST_STEM = 3
MAX_TRAINING_ROWS = 12_000
MAX_FEATURES = 20_000
# Log-likelihood ratio that some harmless features reach by chance in a large vocabulary.
EVIDENCE_THRESHOLD = 9.0
SPARSITY, RIDGE = 0.002, 2.0
# Per training example. Keeps the baseline score near 2%, so one unambiguous insult can flag a text.
BIAS_L2_PENALTY = 0.005
MAX_PASSES = 120
NEWCOMERS_PER_PASS = 20
TOLERANCE = 3e-3


def _words(text: str) -> set[str]:
    """Return the distinct lowercase words in a text, plus the singular form of possible plurals."""
    words = set(WORD_PATTERN.findall(" ".join(set(text.lower().split()))))
    return words.union(
        [word[:-1] for word in words if word[-1] == "s" and len(word) > SHORTEST_STEM]
    )


def extract_features(text: str) -> set[str]:
    """Return a text's words and stems. A stem like `idiot??` matches inflected forms but not longer compounds."""
    words = _words(text)
    return words.union(
        [
            word[:-n] + WILDCARD * n
            for n in ENDING_LENGTHS
            for word in words
            if len(word) - n >= SHORTEST_STEM
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model where a text's logit is `bias` plus the `weights` of its features."""

    weights: dict[str, float]
    bias: float

    @functools.cached_property
    def _by_ending(self) -> list[tuple[itemgetter, dict[str, float]]]:
        """Return a stemmer and stem-to-weight lookup per suffix length, so scoring need not build feature names."""
        lookups = defaultdict(dict)
        for name, weight in self.weights.items():
            lookups[name.count(WILDCARD)][name.rstrip(WILDCARD)] = weight
        return [
            (itemgetter(slice(-suffix_length or None)), lookup)
            for suffix_length, lookup in lookups.items()
        ]

    def probability(self, text: str) -> float:
        words = _words(text)
        weights = (
            lookup[stem]
            for stemmer, lookup in self._by_ending
            for stem in lookup.keys() & map(stemmer, words)
        )
        return float(sigmoid(self.bias + math.fsum(weights)))


class IdentitySwapper:
    def __init__(self, groups: Sequence[str]):
        self._peers = {
            term: terms for terms in map(str.split, groups) for term in terms[1:]
        }

    def _swapped(self, sentence: str, to_neutral: bool) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            if match[0] not in self._peers:
                return match[0]
            alternatives = [term for term in self._peers[match[0]] if term != match[0]]
            return alternatives[0 if to_neutral else sentence_hash % len(alternatives)]

        return WORD_PATTERN.sub(replace_term, sentence)

    def _mentions(self, text: str) -> Iterator[str]:
        sentences = SENTENCE_PATTERN.findall(text.lower())
        return (
            sentence
            for sentence in sentences
            if not self._peers.keys().isdisjoint(WORD_PATTERN.findall(sentence))
        )

    def changes(self, text: str) -> list[tuple[list[str], list[str]]]:
        """Return each sentence's (removed, added) features after swapping in another identity or the neutral term."""
        pairs = [
            (
                extract_features(sentence),
                extract_features(self._swapped(sentence, to_neutral)),
            )
            for sentence in self._mentions(text)
            for to_neutral in (False, True)
        ]
        return [
            (sorted(before - after), sorted(after - before)) for before, after in pairs
        ]


class _SparseColumnMatrix:
    """Column-major sparse matrix, collected to the driver from (`row`, `feature`, `value`) entries."""

    def __init__(self, entries_df: DataFrame, num_features: int):
        table = entries_df.toArrow().sort_by(
            [("feature", "ascending"), ("row", "ascending")]
        )
        self.keys, self._rows = np.unique(table["row"].to_numpy(), return_inverse=True)
        self._features = table["feature"].to_numpy()
        self._values = table["value"].to_numpy()
        self._starts = np.searchsorted(self._features, np.arange(num_features + 1))

    def __getitem__(self, feature: int) -> tuple[np.ndarray, np.ndarray]:
        column_slice = slice(self._starts[feature], self._starts[feature + 1])
        return self._rows[column_slice], self._values[column_slice]

    def dot(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features,
            row_weights[self._rows] * self._values,
            len(self._starts) - 1,
        )


def _run_coordinate_descent(
    texts: _SparseColumnMatrix,
    swaps: _SparseColumnMatrix,
    l2_penalties: np.ndarray,
    fairness: float,
) -> np.ndarray:
    """Minimise log loss plus `fairness` times half the squared logit deltas, using coordinate-wise Newton steps.

    Feature 0 is the bias. Values in `texts` encode the label as 1 or -1. Each pass updates the
    active set of non-zero weights and adds the few candidates with the steepest scaled gradient.
    """
    weights = np.zeros(len(l2_penalties))
    margins = np.zeros(len(texts.keys))
    logit_deltas = np.zeros(len(swaps.keys))
    for _ in range(MAX_PASSES):
        priority = (
            texts.dot(sigmoid(-margins)) - fairness * swaps.dot(logit_deltas) - SPARSITY
        )
        priority = np.where(weights == 0, priority / np.sqrt(l2_penalties), 0)
        max_step = 0.0
        for feature in [
            0,
            *np.argsort(-priority, kind="stable")[:NEWCOMERS_PER_PASS],
            *np.flatnonzero(weights),
        ]:
            (text_rows, signs), (swap_rows, swap_values) = (
                texts[feature],
                swaps[feature],
            )
            errors = sigmoid(-margins[text_rows])
            gradient = (
                fairness * swap_values @ logit_deltas[swap_rows]
                - signs @ errors
                + l2_penalties[feature] * weights[feature]
            )
            hessian = (
                fairness * swap_values @ swap_values
                + errors @ (1 - errors)
                + l2_penalties[feature]
            )
            step = np.clip(-(gradient + SPARSITY * (feature > 0)) / hessian, -1, 1)
            step = max(step, -weights[feature]) if feature else step
            weights[feature] += step
            margins[text_rows] += step * signs
            logit_deltas[swap_rows] += step * swap_values
            max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights


def _select_features(examples_df: DataFrame, toxic_prior: float) -> dict[str, float]:
    """Select up to `MAX_FEATURES` features associated with toxic texts, and map each to its L2 penalty."""
    counts_df = examples_df.select(
        F.explode("features").alias("name"), "label"
    ).groupBy("name")
    counts_df = counts_df.agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    toxic = F.col("toxic")
    clean = F.expr("all - toxic")
    toxic_rate = F.expr("toxic / all")
    evidence = toxic * F.log(toxic_rate / toxic_prior) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - toxic_prior))
    )
    log_odds_ratio = F.log((toxic + 1) / (clean + 1) * (1 - toxic_prior) / toxic_prior)
    l2_penalty = RIDGE * (1 + F.exp(EVIDENCE_THRESHOLD - evidence)) / log_odds_ratio**4
    candidates_df = counts_df.where((toxic >= 2) & (log_odds_ratio > 0.5)).select(
        "name", l2_penalty.alias("ridge")
    )
    return dict(candidates_df.orderBy("ridge", "name").limit(MAX_FEATURES).collect())


def _build_text_entries(examples_df: DataFrame) -> DataFrame:
    feature_name = F.explode(F.array_append("features", BIAS_FEATURE))
    return examples_df.select(
        "draw", feature_name, F.expr("CAST(2 * label - 1 AS TINYINT)")
    ).toDF("row", "name", "value")


def _build_swap_entries(examples_df: DataFrame, max_rows: int) -> DataFrame:
    """Build matrix entries for the most frequent distinct swaps, scaled to weight each squared delta by its count."""
    swaps_df = examples_df.select(F.inline("changes")).groupBy("lost", "gained").count()
    swaps_df = swaps_df.orderBy(F.desc("count"), "lost", "gained").limit(max_rows)
    return swaps_df.withColumn(
        "name", F.explode(F.concat("lost", "gained"))
    ).selectExpr(
        "xxhash64(lost, size(lost), gained) AS row",
        "name",
        "sqrt(count) * IF(array_contains(lost, name), -1, 1) AS value",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    fairness: float = 5.0,
    identity_groups: Sequence[str] = IDENTITY_GROUPS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on up to `max_rows` full texts from `sample_labelled_docs` and up to `max_rows` distinct swaps.

    `fairness` weights the counterfactual penalty; 0 gives a plain classifier. If the labels contain
    only one class, every text is predicted as that class. With no labels, every text scores 0.5.
    """
    spark = docs.sparkSession
    swapper = IdentitySwapper(identity_groups)
    featurize_udf = make_row_udf(
        spark,
        lambda text: (sorted(extract_features(text)), swapper.changes(text)),
        "STRUCT<features: ARRAY<STRING>, changes: ARRAY<STRUCT<lost: ARRAY<STRING>, gained: ARRAY<STRING>>>>",
    )
    sample_df = sample_labelled_docs(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    examples_df = materialized(
        sample_df.select("draw", "label", F.inline(F.array(featurize_udf("text")))),
        "examples",
    )
    num_examples, num_toxic = examples_df.agg(F.count("*"), F.sum("label")).first()
    if not num_examples:
        return ToxicityModel({}, 0.0)
    l2_penalties = {
        BIAS_FEATURE: BIAS_L2_PENALTY * num_examples,
        **_select_features(examples_df, (num_toxic + 1) / (num_examples + 2)),
    }
    names = list(l2_penalties)
    vocab_df = F.broadcast(
        spark.createDataFrame(
            pa.table({"name": names, "feature": np.int32(range(len(names)))})
        )
    )
    entry_dfs = _build_text_entries(examples_df), _build_swap_entries(
        examples_df, max_rows
    )
    matrices = (
        _SparseColumnMatrix(df.join(vocab_df, "name").drop("name"), len(names))
        for df in entry_dfs
    )
    bias, *weights = _run_coordinate_descent(
        *matrices, np.array([*l2_penalties.values()]), fairness
    ).tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(names[1:], weights) if weight}, bias
    )


def _build_score_column(
    docs: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    return make_row_udf(docs.sparkSession, model.probability, "DOUBLE")(
        sanitize_text(text_column)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add each full text's toxicity probability as `score_column`, replacing any column with that name.

    Null and empty texts get the model's minimum score. Rows are scored independently, so duplicates
    and nulls in other columns are allowed. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(score_column, _build_score_column(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    # The generator blocks predicate pushdown, so scoring runs after any repartition meant to parallelise it.
    temp_column = unique_column_name(docs, "score")
    score = F.explode(F.array(_build_score_column(docs, model, text_column)))
    return (
        docs.withColumn(temp_column, score)
        .where(F.col(temp_column) < threshold)
        .drop(temp_column)
    )
