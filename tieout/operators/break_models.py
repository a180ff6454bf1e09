"""Spark ML models trained on the break history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.functions.securities import CASHLIKE
from tieout.operators.joins import lookup
from tieout.operators.positions import (
    HOLDING_KEY,
    METRICS,
    is_break,
    drop_null_holding_keys,
)
from tieout.operators.series import with_calendar
from tieout.operators.triage import BREAK_CAUSES, likely_cause
from tieout.storage.scratch import materialize

_KMEANS_RESTARTS = 3


def _compute_peer_break_rate(holding_days: DataFrame, key: str) -> DataFrame:
    """Compute the break rate per ``key`` and day, excluding one broken holding so that only its peers count."""
    peer_break_rate = (F.count_if("broken") - 1) / F.count("*")
    return holding_days.groupBy(key, "snapshot_date").agg(
        peer_break_rate.alias(f"{key}_share")
    )


def _feature_columns() -> list[Column]:
    # A break already open on the first day has an unknown age, so it does not count as new.
    age = F.col("age")
    is_age_unknown = F.col("age") == F.col("day_no")
    return [
        (age == 0) & ~is_age_unknown,
        (age == 1) & ~is_age_unknown,
        F.log1p(age),
        F.col("earlier_breaks") > age,
        F.col("is_stuck"),
        F.col("is_cash"),
        F.col("units_diff").isNull(),
        F.log1p(F.least("mv_diff", F.lit(1e15))),
        *[F.col(f"{key}_share") for key in HOLDING_KEY],
        *[F.col("cause") == cause for cause in BREAK_CAUSES],
    ]


def build_clearance_examples(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one example per holding and break day, with ``features`` and a next-day ``cleared`` label.

    Features use only data up to and including that day: the break's age, cause and size, whether the
    units difference is unchanged, and the peer break rates of its account and security. ``cleared`` is
    null on the last day.
    """
    holding_days = materialize(
        drop_null_holding_keys(history)
        .groupBy(*HOLDING_KEY, "snapshot_date")
        .agg(
            F.bool_or(is_break()).alias("broken"),
            likely_cause().alias("cause"),
            F.bool_or(F.col("category") == CASHLIKE).alias("is_cash"),
            F.max("units_diff").alias("units_diff"),
            F.max("mv_diff").alias("mv_diff"),
        )
    )
    day_no = F.col("day_no")
    units_diff = F.col("units_diff")
    window = Window.partitionBy(*HOLDING_KEY).orderBy(day_no)
    is_consecutive = F.lag("day_no").over(window).eqNullSafe(day_no - 1)
    breaks = with_calendar(holding_days.where("broken"), days).withColumns(
        {
            "age": day_no - F.max(F.when(~is_consecutive, day_no)).over(window),
            "earlier_breaks": F.row_number().over(window) - 1,
            "is_stuck": is_consecutive
            & (units_diff > 0)
            & (F.lag(units_diff).over(window) == units_diff),
            "cleared": F.when(
                F.col("next_day").isNotNull(),
                ~F.lead("day_no").over(window).eqNullSafe(day_no + 1),
            ),
        }
    )
    for key in HOLDING_KEY:
        breaks = lookup(
            breaks, _compute_peer_break_rate(holding_days, key), [key, "snapshot_date"]
        )
    features = F.array(
        [
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in _feature_columns()
        ]
    )
    return materialize(
        breaks.select(
            *HOLDING_KEY, "snapshot_date", "cleared", features.alias("features")
        )
    )


def train_clearance_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the ``build_clearance_examples`` rows with a known outcome.

    One all-zero example per class is added, so the model predicts 0.5 when there is no other training data.
    """
    class_ids = examples.sparkSession.range(2, numPartitions=1)
    dummy_examples = class_ids.select(
        F.col("id") == 0, F.array_repeat(F.lit(0.0), len(_feature_columns()))
    )
    train_df = (
        examples.where("cleared is not null")
        .select("cleared", "features")
        .union(dummy_examples)
        .select(
            F.col("cleared").cast("double").alias("label"),
            array_to_vector("features").alias("features"),
        )
    )
    return LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)


def predict_clear_probability(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return each example's holding key, outcome and predicted probability of clearing by the next day."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *HOLDING_KEY,
        "cleared",
        vector_to_array("probability")[1].alias("clear_probability"),
    )


def cluster_accounts(history: DataFrame, max_clusters: int) -> DataFrame:
    """Compute each account's failure rate per metric and assign it to one of up to ``max_clusters`` k-means clusters.

    Many accounts share a profile, so the model is fitted on distinct profiles weighted by account count.
    k-means can converge to a poor local optimum, so the lowest-cost model from several restarts is used.
    """
    rate_cols = [f"{metric}_rate" for metric in METRICS]
    profiles = materialize(
        history.where("account_id is not null")
        .groupBy("account_id")
        .agg(
            *[
                (F.count_if(~F.col(f"{m}_reconciled")) / F.count("*")).alias(name)
                for m, name in zip(METRICS, rate_cols)
            ]
        )
    )
    features = array_to_vector(F.array(*rate_cols)).alias("features")
    train_df = profiles.groupBy(*rate_cols).count().select(features, "count")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    estimators = [
        KMeans(
            k=max_clusters,
            seed=seed,
            maxIter=50,
            weightCol="count",
            predictionCol="cluster_id",
        )
        for seed in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        history.sparkSession,
        [partial(estimator.fit, train_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.select("*", features)).drop("features")
