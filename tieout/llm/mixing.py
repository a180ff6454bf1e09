"""Mixing sources to target weights by capped water-filling, in built-in expressions only.

Each source's target is its weight times a common level, but at most a number of epochs of its own words. A
target is met by repeating all of the source's documents a whole number of times and taking one more copy of
those whose seeded draw lies below a cutoff. The cutoff is the exact point, in the order of the draws, at which
the words come closest to the target. So the plan is one row per source, and applying it needs no sort of texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.groups import join_groups, exclusive_running_sum, with_global_rank
from tieout.operators.joins import lookup
from tieout.operators.sizing import get_shuffle_partitions
from tieout.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 62

# Weights are added as decimals, so that the order of the rows cannot change a target.
_WEIGHT_TYPE = "decimal(28, 12)"


@dataclass(frozen=True)
class MixConfig:
    """The mix takes ``share`` times all the words there are, and no source more than ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (self.share >= 0 and self.max_epochs >= 0):
            raise ValueError("share and max_epochs must not be negative.")

    def draw(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 64 - _DRAW_BITS
        ).alias("draw")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source``, in the order of code points with null last, with the next ``weight`` of the cycle."""
    ranked = with_global_rank(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def _compute_document_sizes(docs: DataFrame, rules: MixConfig) -> DataFrame:
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "bigint"
    )
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), rules.draw())
    )


def _compute_water_level(sources: DataFrame, rules: MixConfig) -> float:
    """Words per unit of weight. Each pass clamps the sources that are full and shares the rest among the others."""
    level, clamped_before = 0.0, -1
    while True:
        full = (
            F.col("source_size") * rules.max_epochs
            <= F.col("weight").cast("double") * level
        )
        words, clamped_words, clamped, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(full, F.col("source_size")).otherwise(0)),
            F.count_if(full),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if clamped == clamped_before or not open_weight:
            return level
        level = max(
            level,
            (words * rules.share - clamped_words * rules.max_epochs)
            / float(open_weight),
        )
        clamped_before = clamped


def _compute_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the first draw whose documents would take it further from its ``remainder`` of words.

    Draws are totalled in more ranges than there are partitions, and only the range in which a source reaches its
    remainder is put in order. So even the largest source gives a window fewer rows than an average task has.
    """
    shift = _DRAW_BITS - get_shuffle_partitions(sizes.sparkSession).bit_length()
    ranged = sizes.withColumn("range", F.shiftright("draw", shift))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
    crossing = (
        lookup(
            totals, targets.select("source", "remainder"), ["source"], nulls_match=True
        )
        .withColumn(
            "missing",
            F.col("remainder") - exclusive_running_sum("size", "range", "source"),
        )
        .where("missing > 0 and missing <= size")
        .select("source", "range", "missing")
    )
    return (
        lookup(ranged, crossing, ["source", "range"], "inner", nulls_match=True)
        .groupBy("source", "draw", "missing")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "helps",
            exclusive_running_sum("size", "draw", "source") + F.col("size") / 2
            < F.col("missing"),
        )
        .groupBy("source")
        .agg(
            F.expr(
                "coalesce(min(draw) filter (where not helps), max(draw) + 1) as cutoff"
            )
        )
    )


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, rules: MixConfig
) -> DataFrame:
    """One row per source with its ``target``, its ``whole`` repetitions and the ``cutoff`` for one more."""
    usable = weights.where("weight > 0 and not isnan(weight)")
    weight = usable.groupBy("source").agg(
        F.max("weight").cast(_WEIGHT_TYPE).alias("weight")
    )
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    sources = materialize(
        lookup(sources, weight, ["source"], nulls_match=True).fillna(0, ["weight"])
    )
    target = F.least(
        F.col("source_size") * float(rules.max_epochs),
        F.col("weight").cast("double") * _compute_water_level(sources, rules),
    )
    targets = (
        sources.select("source", "members", "source_size", target.alias("target"))
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", F.expr("target - whole * source_size"))
    )
    return materialize(
        lookup(
            targets, _compute_cutoffs(sizes, targets), ["source"], nulls_match=True
        ).drop("remainder")
    )


def _with_repeats(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    repeats = F.expr("whole + if(draw < cutoff, 1, 0)")
    return join_groups(rows, quotas, "source", "draw").withColumn("repeats", repeats)


def plan_mix(
    docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``repeats`` and ``source``.

    ``weights`` has a ``source`` and its ``weight``. Sizes are words of the whole text, and ``taken`` is ``size``
    times ``repeats``. A source's taken words miss its target by at most half its longest document, and the same
    seed gives the same mix however the rows are partitioned. If all sources are full, the mix stays short.

    A null or empty text has size 0. Null is a source like any other. A source with no words or no positive weight
    has target 0 and no repeats; of several weights the largest counts. Repeated rows each count and are drawn
    together, as one longer document. A null ``doc_id`` stays null. Other columns are ignored.
    """
    sizes = _compute_document_sizes(docs, rules)
    return _with_repeats(sizes, _compute_quotas(sizes, weights, rules)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats as taken",
        "repeats",
        "source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
) -> DataFrame:
    """The mix itself: each row, with all its columns and its own id, as often as ``plan_mix`` repeats it."""
    rows = docs.select("source", rules.draw(), F.struct("*").alias("row"))
    repeated = _with_repeats(
        rows, _compute_quotas(_compute_document_sizes(docs, rules), weights, rules)
    )
    return repeated.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    ).select("row.*")
