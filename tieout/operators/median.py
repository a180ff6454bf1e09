"""Exact median for groups too large to fit in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.joins import lookup


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of a column per key, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. This first bounds the
    median with approximate percentiles. Clamping the values to those bounds preserves the median and
    leaves only about ``4 / accuracy`` of them distinct, to be counted and ranked.
    """
    values = df.select(*keys, F.col(column).alias("value")).where("value is not null")
    margin = min(2 / accuracy, 0.5)
    bounds = F.percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy)
    group_bounds = values.groupBy(*keys).agg(bounds.alias("ends"))
    clamped = F.least(F.greatest("value", F.col("ends")[0]), F.col("ends")[1])
    group_window = Window.partitionBy(*keys)
    ranked = (
        lookup(values, group_bounds, keys, "inner", nulls_match=True)
        .groupBy(*keys, clamped.alias("value"))
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(group_window.orderBy("value"))
            - F.sum("count").over(group_window),
        )
    )
    lower_median = F.min(F.when(F.col("past_half") >= 0, F.col("value")))
    upper_median = F.min(F.when(F.col("past_half") > 0, F.col("value")))
    return ranked.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
