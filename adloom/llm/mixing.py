"""Weighted mixing of data sources using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at a maximum
number of epochs. Any shortfall from a small source is redistributed to the others by weight. A target
of 2.4 epochs includes every document twice, plus a seeded sample covering 40% of the source's words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import seeded_document_hash, restore_document_columns
from adloom.llm.expressions import words
from adloom.operators.keyed import join_lookup, broadcast_if_few
from adloom.operators.ordered import (
    running_sum,
    with_running_aggregates,
    with_row_number,
)
from adloom.workspace import materialize

DEFAULT_WEIGHTS = (5, 2, 1)

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None applies to documents with a null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_lookup(sources, weight_lookup, ["source"]).fillna(
            {"weight": default}
        )

    return assign_weights


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "number")
        pattern_index = ((F.col("number") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, pattern)))[pattern_index]
        ).drop("number")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture of sources.

    Attributes:
        sizes: Each document's ``doc_id``, ``source``, ``size`` in words and seeded sampling hash (``draw``).
        sources: Each ``source`` with its ``source_size``, ``weight``, ``target`` in words,
            ``whole_epochs``, and ``last_draw``, the largest hash sampled for an extra repetition.
        seed: The seed for the sampling hash.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allocations(self) -> DataFrame:
        """Return each document's ``size``, source statistics, and number of ``repetitions``, which may be 0."""
        allocated = self._with_repetitions(self.sizes)
        return allocated.select(
            "doc_id", "source", "size", "source_size", "weight", "target", "repetitions"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document copy. Adds or replaces a 1-based ``repetition`` column.

        A document's repetition count depends only on its source and id, so texts are not shuffled
        unless there are too many sources to broadcast.
        """
        packed = docs.select(
            "source",
            seeded_document_hash(self.seed).alias("draw"),
            F.struct("*").alias("row"),
        )
        sampled = self._with_repetitions(packed).filter(F.col("repetitions") > 0)
        repeated = sampled.select(
            "row", F.explode(F.sequence(F.lit(1), "repetitions")).alias("number")
        )
        return restore_document_columns(repeated, repetition=F.col("number"))

    def _with_repetitions(self, df: DataFrame) -> DataFrame:
        extra_repetition = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
        joined = join_lookup(df, broadcast_if_few(self.sources), ["source"], "inner")
        return joined.withColumn(
            "repetitions", F.col("whole_epochs") + extra_repetition
        )


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the word count of ``docs``. The result is deterministic for a given seed.

    Documents are never split, so each source is within half its longest document of its target. If
    the capped sources cannot fill the budget, the mixture is smaller. Sources with a non-positive
    weight or no words contribute nothing.

    A null text has size 0, and texts are never truncated. A null source is treated as its own source.
    Every row is counted, and rows that share an id get the same sampling hash and repetition count;
    rows with a null id are hashed by text. Other columns are ignored. Empty input produces an empty mixture.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    word_count = F.size(words("text")).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            seeded_document_hash(seed).alias("draw"),
        )
    )
    source_sizes = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(weighting(source_sizes))

    target = water_filled_target(sources, budget, max_epochs)
    whole_epochs = F.zeroifnull(
        F.floor(F.try_divide(target, F.col("source_size")))
    ).cast("int")
    sources = sources.withColumns({"target": target, "whole_epochs": whole_epochs})

    # The running sum is range-partitioned, so a skewed source (e.g. a third of all rows) is spread over many tasks.
    sizes_by_hash = sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    cumulative_sizes = with_running_aggregates(
        sizes_by_hash, ["source"], ["draw"], ahead=running_sum(F.col("size"))
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    thresholds = (
        join_lookup(cumulative_sizes, broadcast_if_few(sources), ["source"], "inner")
        .filter(F.col("ahead") + F.col("size") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return Mixture(
        sizes, materialize(join_lookup(sources, thresholds, ["source"])), seed
    )


def water_filled_target(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Return each source's target word count: its ``weight`` times a common water level, up to its cap.

    Each iteration clamps the sources that have reached their cap and raises the level so that the others
    cover the shortfall. Only aggregates are collected to the driver, so there may be any number of sources.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        aggregates = (
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            *map(F.zeroifnull, aggregates)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(weight * level, cap)
        level = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped
