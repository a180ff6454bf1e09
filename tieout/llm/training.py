"""Shared classifier training utilities: label joins, bounded sampling and Platt scaling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.storage.scratch import materialize


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id is not null and label in (0, 1)"
    )
    return materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )


def join_labels(
    docs: DataFrame, labels: DataFrame, max_broadcast: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and a ``weight`` of 1 for every document labelled 0 or 1.

    Null ids are dropped, and an id with both labels resolves to 1. Up to ``max_broadcast`` labels are broadcast
    to avoid shuffling the texts. Above that limit, the texts are shuffled once and the result is materialized.
    """
    valid_labels = _get_valid_labels(labels).withColumn("weight", F.lit(1.0))
    texts = docs.select("doc_id", "text")
    if valid_labels.count() <= max_broadcast:
        return texts.join(F.broadcast(valid_labels), "doc_id")
    return materialize(texts.join(valid_labels, "doc_id"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, per_class: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and ``weight`` for a sample of up to ``per_class`` ids per class.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 or 1 are dropped, and an id with both
    labels resolves to 1. Ids are sampled by a seeded hash and then broadcast to avoid shuffling the texts. The
    weights restore the class proportions of the full label set.
    """
    valid_labels = _get_valid_labels(labels)
    class_counts = valid_labels.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    sample_sizes = [min(count, per_class) for count in class_counts]
    negatives, positives = (
        valid_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(per_class)
        .withColumn(
            "weight",
            F.lit(
                class_counts[label]
                * sum(sample_sizes)
                / max(sample_sizes[label] * sum(class_counts), 1)
            ),
        )
        for label in (0, 1)
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )


def deduplicate_examples(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Return one row per ``doc_id``, with ``feature_cols``, ``label`` and ``weight``."""
    deduplicated = df.groupBy("doc_id").agg(
        F.min(F.struct(*feature_cols, "label", "weight")).alias("example")
    )
    return deduplicated.select("doc_id", "example.*")


def collect_examples(sample: DataFrame, feature_cols: list[str]) -> pa.Table:
    """Collect ``feature_cols``, ``label`` and ``weight`` to the driver, deduplicated and sorted by ``doc_id``."""
    return deduplicate_examples(sample, feature_cols).toArrow().sort_by("doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_platt_scaling(examples: DataFrame, score_col: str) -> tuple[float, float]:
    """Fit the slope and intercept that map ``score_col`` to the log-odds of ``label`` 1 (Platt, 1999).

    Targets are smoothed away from 0 and 1, which keeps the slope finite when the classes are separable.
    Each Newton step is one aggregation over all examples, weighted by ``weight``.
    """
    examples = materialize(
        examples.select(F.col(score_col).alias("x"), "label", "weight")
    )
    num_neg, num_pos = examples.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    target = F.when(F.col("label") == 1, (num_pos + 1) / (num_pos + 2)).otherwise(
        1 / (num_neg + 2)
    )
    x = F.col("x")
    log_odds = F.col("log_odds")
    fitted = F.col("fitted")
    l2_penalty = 1e-6
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    error = fitted - target
    variance = fitted * (1 - fitted)
    terms = [
        softplus - target * log_odds,
        error * x,
        error,
        variance * x * x,
        variance * x,
        variance,
    ]
    # Sum as decimals so that the result is independent of row order and reruns are deterministic.
    agg_exprs = [
        F.sum((F.col("weight") * term).cast("decimal(38, 18)")).cast("double")
        for term in terms
    ]

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and Newton step at ``params``."""
        df = examples.withColumn("log_odds", x * float(params[0]) + float(params[1]))
        totals = (
            df.withColumn("fitted", F.exp(log_odds - softplus)).agg(*agg_exprs).first()
        )
        totals = np.array([total or 0.0 for total in totals])
        gradient = totals[1:3] + l2_penalty * params
        hessian = totals[[[3, 4], [4, 5]]] + l2_penalty * np.eye(2)
        return (
            totals[0] + l2_penalty * params @ params / 2,
            gradient,
            np.linalg.solve(hessian, gradient),
        )

    params = np.zeros(2)
    loss, gradient, step = evaluate(params)
    # The final step skips the line search, since rounding error would mask its improvement in the loss.
    while gradient @ step > 1e-10 * (1 + loss):
        if (candidate := evaluate(params - step))[0] < loss:
            params, (loss, gradient, step) = params - step, candidate
        else:
            step = step / 2
    slope, intercept = params - step
    return float(slope), float(intercept)
