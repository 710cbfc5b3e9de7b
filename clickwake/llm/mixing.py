"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source's target gives each of its documents a fractional sampling rate. The integer part is a
guaranteed number of copies. The fractional parts are rounded pairwise: two documents pool their residual
word allocations, which are randomly shifted to one of them until it is rounded up or the other is rounded
down. The unresolved document is then paired with the next. This preserves both each document's expected
share and the total word count. Small groups are processed in parallel, and their unresolved documents
move up to the next level of a tree reduction.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.rows import (
    column,
    join_by_key,
    row_key,
    sanitize_text,
    unique_column_name,
)
from clickwake.plans.groups import join_lookup_table, shuffled
from clickwake.plans.ordered import with_global_rank
from clickwake.plans.reuse import materialized

FAN_IN = 128


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence
    assigned round-robin to the sources in code point order, null last. A total of `budget` times the
    corpus word count is split by weight. Each source is capped at `max_repeats` times its own word
    count, and the excess is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return (
        with_global_rank(sources, "source")
        .withColumn("weight", round_robin_weight)
        .drop("rank")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until no more sources hit their cap."""
    cap = F.col("source_size") * config.max_repeats
    words_per_weight = 0.0
    prev_uncapped_count = None
    while True:
        is_uncapped = F.col("weight") * words_per_weight < cap
        total_words, capped_words, uncapped_weight, uncapped_count = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0).otherwise(cap)),
            # Sum as decimal, because a sum of doubles depends on row order.
            F.sum(F.when(is_uncapped, F.col("weight").cast("decimal(38, 18)"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, cap.cast("double")),
            )
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - capped_words) / float(uncapped_weight),
        )
        prev_uncapped_count = uncapped_count


def _resolve_rounding_pair(acc: Column, candidate: Column) -> Column:
    """Round either the unresolved candidate in `acc` or the incoming one, leaving the other in `open`.

    Each candidate has `size` words and a residual allocation, `owed`. Keys rounded up are appended to `won`.
    """
    pivot = acc["open"]
    total_residual = pivot["owed"] + candidate["owed"]
    upper_bound = F.least(pivot["size"], total_residual)
    lower_bound = F.greatest(total_residual - candidate["size"], F.lit(0.0))

    def transfer_residual(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = F.struct(
            donor.withField("owed", total_residual - recipient["size"]).alias("open"),
            F.array_append(acc["won"], recipient["row_key"]).alias("won"),
        )
        donor_rounded_down = F.struct(
            recipient.withField("owed", total_residual).alias("open"),
            acc["won"].alias("won"),
        )
        return F.when(
            total_residual >= recipient["size"], recipient_rounded_up
        ).otherwise(donor_rounded_down)

    pivot_is_recipient = (
        candidate["draw"] * (upper_bound - lower_bound) < pivot["owed"] - lower_bound
    )
    return F.when(pivot_is_recipient, transfer_residual(pivot, candidate)).otherwise(
        transfer_residual(candidate, pivot)
    )


def _run_rounding_level(candidates: DataFrame, level: int, seed: int) -> DataFrame:
    """Hash each source's candidates into buckets of about `FAN_IN`, and round all but one candidate per bucket."""

    def seeded_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(f"{salt} {seed} {level}"), "row_key")

    num_buckets = F.ceil(F.col("entrants") / FAN_IN)
    uniform_draw = F.shiftrightunsigned(seeded_hash("draw"), 11) / float(1 << 53)
    candidate = F.struct(
        seeded_hash("turn").alias("turn"),
        "row_key",
        uniform_draw.alias("draw"),
        "size",
        "owed",
    )
    buckets = candidates.groupBy(
        "source",
        num_buckets.alias("entrants"),
        F.pmod(seeded_hash("node"), num_buckets).alias("node"),
    ).agg(F.sort_array(F.collect_list(candidate)).alias("queue"))
    empty_keys = F.array().cast(
        f"array<{candidates.schema['row_key'].dataType.simpleString()}>"
    )
    initial_state = F.struct(F.col("queue")[0].alias("open"), empty_keys.alias("won"))
    reduced = buckets.withColumn(
        "end",
        F.aggregate(
            F.slice("queue", 2, F.size("queue")), initial_state, _resolve_rounding_pair
        ),
    )
    return reduced.select(
        "source",
        "entrants",
        "end.won",
        "end.open.row_key",
        "end.open.size",
        "end.open.owed",
    )


def _select_rounded_up_keys(
    candidates: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Return the `row_key` of each candidate rounded up. Each source's last unresolved candidate is rounded to nearest."""
    rounded_up_keys = candidates.select("row_key").limit(0)
    for level in itertools.count(1):
        candidates = materialized(
            _run_rounding_level(candidates, level, seed), "rounding"
        )
        rounded_up_keys = rounded_up_keys.union(candidates.select(F.explode("won")))
        if FAN_IN**level >= max_source_rows:
            return rounded_up_keys.union(
                candidates.where("2 * owed >= size").select("row_key")
            )


def _build_mix_plan(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    source_name = column(source_column)
    doc_sizes = docs.select(
        column(id_column).alias("id"),
        row_key(id_column, text_column, source_column).alias("row_key"),
        F.struct(
            source_name.isNull().alias("unnamed"), source_name.alias("name")
        ).alias("source"),
        word_count(sanitize_text(text_column)).alias("size"),
    )
    doc_sizes = materialized(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("entrants")
    )
    sources = materialized(_with_weights(sources, config.weights), "weights")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = join_lookup_table(
        doc_sizes, _with_targets(sources, config), "source", "row_key"
    ).withColumn("rate", rate)
    candidates = (
        doc_rates.where("rate > floor(rate)")
        .groupBy("source", "entrants", "row_key", "rate")
        .agg(F.sum("size").cast("double").alias("size"))
        .withColumn("owed", F.expr("size * (rate - floor(rate))"))
    )
    rounded_up_keys = _select_rounded_up_keys(
        candidates, sources.agg(F.max("entrants")).first()[0] or 0, config.seed
    )
    return doc_rates.join(
        shuffled(rounded_up_keys.withColumn("extra", F.lit(1))), "row_key", "left"
    ).withColumn("copies", F.expr("CAST(floor(rate) + coalesce(extra, 0) AS INT)"))


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row's id, `size` in words, its source's `source_size` and `target`, `taken` and `copies`.

    Each source is within half a document of its target, regardless of document length. The plan is
    deterministic for the same rows and seed, independent of partitioning. Null is treated as a regular
    source, and ids may be null. Texts that are null or have no words get zero copies. Repeated rows all
    count, and are rounded together as one document. Empty input gives an empty result.
    """
    return _build_mix_plan(docs, config, id_column, text_column, source_column).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        F.expr("size * copies AS taken"),
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row by its number of `copies` in `plan_mix`, preserving all columns and the original id."""
    copies_column = unique_column_name(docs, "copies")
    copy_counts = _build_mix_plan(
        docs, config, id_column, text_column, source_column
    ).where("copies > 0")
    copy_counts = materialized(
        copy_counts.select("row_key", F.col("copies").alias(copies_column)).distinct(),
        "mix",
    )
    sampled_docs = join_by_key(
        docs, row_key(id_column, text_column, source_column), copy_counts, "inner"
    )
    return sampled_docs.withColumn(
        copies_column, F.explode(F.sequence(F.lit(1), copies_column))
    ).drop(copies_column)
