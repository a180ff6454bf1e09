"""Time series operators: calendars of observed days, forward fill, as-of joins and consecutive runs.

A *series* has at most one row per key and date, so each key's window partition is bounded by the calendar size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.operators.joins import semi_join, salted_lookup


def collect_distinct_days(df: DataFrame, day_column: str) -> list[date]:
    """Collect the distinct non-null dates in a column, in ascending order."""
    return sorted(day for (day,) in df.select(day_column).dropna().distinct().collect())


def build_calendar(
    spark: SparkSession, days: Sequence[date], day_column: str = "snapshot_date"
) -> DataFrame:
    """Build a calendar with one row per given day, holding its index and the previous and next given day."""
    days = sorted(days)
    columns = {
        day_column: pa.array(days, pa.date32()),
        "day_no": pa.array(range(len(days)), pa.int32()),
        "previous_day": pa.array([None, *days][:-1], pa.date32()),
        "next_day": pa.array([*days, None][1:], pa.date32()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_calendar(
    df: DataFrame, days: Sequence[date], day_column: str = "snapshot_date"
) -> DataFrame:
    """Filter to the given days and add the ``build_calendar`` columns."""
    return df.join(build_calendar(df.sparkSession, days, day_column), day_column)


def forward_fill(
    series: DataFrame, keys: Sequence[str], day_column: str, days: Sequence[date]
) -> DataFrame:
    """Forward-fill each row over the given days until the key's next row; ``quoted_on`` holds the original date.

    Each row is exploded over its own span, which avoids a cross join of keys and days.
    """
    day_window = Window.partitionBy(*keys).orderBy("day_no")
    next_day_no = F.lead("day_no", default=len(days)).over(day_window)
    spans = with_calendar(series, days, day_column).withColumn(
        "_span", F.sequence("day_no", next_day_no - 1)
    )
    fill_columns = [column for column in series.columns if column != day_column]
    filled = spans.select(
        *fill_columns,
        F.col(day_column).alias("quoted_on"),
        F.explode("_span").alias("day_no"),
    )
    return filled.join(
        build_calendar(series.sparkSession, days, day_column), "day_no"
    ).select(*series.columns, "quoted_on")


def align_asof(
    left: DataFrame, right: DataFrame, key: str, day_column: str
) -> DataFrame:
    """Match each ``left`` row to the latest ``right`` row for its key on or before its date.

    Both inputs must be series. ``quoted_on`` holds the date of the matched row.
    """
    join_keys = [key, day_column]
    value_columns = [column for column in right.columns if column not in join_keys]
    observations = right.select(
        *join_keys,
        F.struct(*value_columns, F.col(day_column).alias("quoted_on")).alias("_known"),
    )
    is_left_row = F.col("_known").isNull()
    asof_window = (
        Window.partitionBy(key)
        .orderBy(day_column, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        observations.unionByName(left, allowMissingColumns=True)
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(asof_window))
        .where(is_left_row)
        .select(*left.columns, "_latest.*")
    )


def asof_join(
    facts: DataFrame,
    series: DataFrame,
    key: str,
    day_column: str,
    allowed_days: DataFrame | None = None,
    salt_column: str | None = None,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``align_asof`` to a fact table, which may have any number of rows per key and day.

    Only distinct (key, day) pairs go through the window, so skewed keys add no cost there. Facts whose
    key is null or in ``hot_keys`` are salted by ``salt_column``, which defaults to the day column.
    If ``allowed_days`` is given, facts on other days are left unmatched.
    """
    fact_keys = facts.select(key, day_column).dropna().distinct()
    if allowed_days is not None:
        fact_keys = semi_join(fact_keys, allowed_days.toDF(day_column), [day_column])
    matches = align_asof(fact_keys, series, key, day_column).where(
        "quoted_on is not null"
    )
    return salted_lookup(
        facts, matches, [key, day_column], salt_column or day_column, hot_keys
    )


def find_consecutive_runs(
    series: DataFrame, keys: Sequence[str], days: Sequence[date], *aggregates: Column
) -> DataFrame:
    """Return one row per key and maximal run of consecutive ``snapshot_date`` values in ``days`` (gaps and islands).

    Each row has ``first_day``, ``last_day``, ``day_after`` (null if the run is still open), ``day_count``
    and the given aggregates computed over the run.
    """
    day_window = Window.partitionBy(*keys).orderBy("day_no")
    return (
        with_calendar(series, days)
        .withColumn("_run", F.col("day_no") - F.row_number().over(day_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.max_by("next_day", "day_no").alias("day_after"),
            F.count("*").cast("int").alias("day_count"),
            *aggregates,
        )
        .drop("_run")
    )
