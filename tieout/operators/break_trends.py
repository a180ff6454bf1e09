"""Trend analysis of reconciliation breaks across daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.numbers import or_zero
from tieout.functions.securities import CATEGORIES
from tieout.operators.joins import lookup
from tieout.operators.positions import HOLDING_KEY, is_break, drop_null_holding_keys
from tieout.operators.series import build_calendar, find_consecutive_runs, with_calendar

MV_TOLERANCES = (1, 10, 25, 50, 100, 1000)
AGING_BUCKETS = (1, 2, 5, 10, 30)


def aggregate_holding_days(history: DataFrame) -> DataFrame:
    """Aggregate to one row per holding and day, with break flags and the maximum market value difference."""
    return (
        drop_null_holding_keys(history)
        .groupBy(*HOLDING_KEY, "snapshot_date")
        .agg(
            F.bool_or(is_break()).alias("broken"),
            F.bool_or(~F.col("units_reconciled")).alias("units_broken"),
            F.bool_or(~F.col("price_reconciled")).alias("price_broken"),
            F.max("mv_diff").alias("mv_diff"),
        )
    )


def find_break_episodes(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each run of consecutive days on which a holding was out of tolerance."""
    breaks = aggregate_holding_days(history).where("broken")
    return find_consecutive_runs(
        breaks, HOLDING_KEY, days, F.max("mv_diff").alias("max_mv_diff")
    ).select(
        *HOLDING_KEY,
        F.col("first_day").alias("opened_on"),
        F.col("last_day").alias("last_seen_on"),
        F.col("day_after").alias("fixed_on"),
        F.col("day_count").alias("days_open"),
        "max_mv_diff",
        F.row_number()
        .over(Window.partitionBy(*HOLDING_KEY).orderBy("first_day"))
        .alias("episode_no"),
    )


def compute_break_aging(
    episodes: DataFrame,
    custodians: DataFrame,
    bucket_starts: Sequence[int] = AGING_BUCKETS,
) -> DataFrame:
    """Count the open episodes from ``find_break_episodes`` per custodian and aging bucket."""
    aging_bucket = F.array_max(
        F.filter(F.lit([1, *bucket_starts]), lambda start: start <= F.col("days_open"))
    )
    per_account = (
        episodes.where("fixed_on is null")
        .groupBy("account_id", aging_bucket.alias("days_open_from"))
        .agg(F.count("*").alias("breaks"), F.min("opened_on").alias("opened_on"))
    )
    return (
        lookup(per_account, custodians, ["account_id"])
        .groupBy("custodian", "days_open_from")
        .agg(
            F.sum("breaks").alias("breaks"),
            F.count("*").alias("accounts"),
            F.min("opened_on").alias("oldest_since"),
        )
    )


def compute_break_trend(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return daily counts of holdings and of open, new, continuing and fixed breaks."""
    is_broken = F.col("broken")
    snapshot_date = F.col("snapshot_date")
    broken_again_on = F.lead(F.when(is_broken, snapshot_date)).over(
        Window.partitionBy(*HOLDING_KEY).orderBy(snapshot_date)
    )
    per_day = (
        with_calendar(
            aggregate_holding_days(history).withColumn(
                "broken_again_on", broken_again_on
            ),
            days,
        )
        .groupBy("snapshot_date", "next_day")
        .agg(
            F.count("*").alias("holdings"),
            F.count_if(is_broken).alias("open"),
            F.count_if(
                is_broken & (F.col("broken_again_on") == F.col("next_day"))
            ).alias("staying"),
        )
    )
    # Emit two rows per day: its own holdings and open breaks, and the next day's continuing and fixed breaks.
    stacked_counts = per_day.selectExpr(
        "stack(2, snapshot_date, holdings, open, 0L, 0L, next_day, 0L, 0L, staying, open - staying)"
        " as (snapshot_date, holdings, open_breaks, continuing_breaks, fixed_breaks)"
    )
    date_spine = build_calendar(history.sparkSession, days).select("snapshot_date")
    return (
        stacked_counts.where(snapshot_date.isNotNull())
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            *[
                or_zero(F.sum(column)).alias(column)
                for column in stacked_counts.columns[1:]
            ]
        )
        .withColumn("new_breaks", F.col("open_breaks") - F.col("continuing_breaks"))
        .select(
            "snapshot_date",
            "holdings",
            "open_breaks",
            "new_breaks",
            "continuing_breaks",
            "fixed_breaks",
        )
    )


def find_systemic_breaks(
    history: DataFrame, min_holders: int = 3, min_broken_percent: int = 80
) -> DataFrame:
    """Return, per day, the securities that break in at least ``min_broken_percent`` of the accounts holding them."""
    return (
        aggregate_holding_days(history)
        .groupBy("snapshot_date", "security_id")
        .agg(
            F.count("*").alias("holders"),
            F.count_if("broken").alias("broken_holders"),
            F.count_if("units_broken").alias("unit_holders"),
            F.count_if("price_broken").alias("price_holders"),
        )
        .where(F.col("holders") >= min_holders)
        .where(F.col("broken_holders") * 100 >= F.col("holders") * min_broken_percent)
    )


def tolerance_sweep(
    history: DataFrame, tolerances: Sequence[int] = MV_TOLERANCES
) -> DataFrame:
    """Count the market value breaks and affected accounts at each tolerance.

    All tolerances are aggregated in one pass, so only the small result is exploded to one row per tolerance.
    """
    group_keys = ["snapshot_date", "category"]
    tolerance_by_column = {
        f"breaks_{index}": tolerance for index, tolerance in enumerate(tolerances)
    }
    per_account = history.groupBy(*group_keys, "account_id").agg(
        F.count("*").alias("positions"),
        *[
            F.count_if(F.col("mv_diff") >= tolerance).alias(column)
            for column, tolerance in tolerance_by_column.items()
        ],
    )
    outcomes = [
        F.struct(
            F.lit(tolerance).alias("mv_tolerance"),
            F.sum("positions").alias("positions"),
            F.sum(column).alias("mv_breaks"),
            F.count_if(F.col("account_id").isNotNull() & (F.col(column) > 0)).alias(
                "accounts_affected"
            ),
        )
        for column, tolerance in tolerance_by_column.items()
    ]
    return (
        per_account.groupBy(*group_keys)
        .agg(F.array(outcomes).alias("outcomes"))
        .select(*group_keys, F.inline("outcomes"))
    )


def pivot_breaks_by_category(history: DataFrame) -> DataFrame:
    """Count breaks per account and day, with one column per security category."""
    category_counts = [
        F.count_if(is_break() & (F.col("category") == category)).alias(
            category.lower().replace(" ", "_")
        )
        for category in CATEGORIES
    ]
    return (
        history.where("account_id is not null")
        .groupBy("snapshot_date", "account_id")
        .agg(*category_counts, F.count_if(is_break()).alias("total"))
    )
