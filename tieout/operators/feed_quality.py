"""Data quality metrics for detecting incomplete or corrupt daily feeds before reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.logic import all_of, any_of
from tieout.functions.numbers import or_zero
from tieout.functions.text import quoted

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _aggregate_account_days(
    feed: str, positions: DataFrame, account_col: str, security_col: str, mv_col: str
) -> DataFrame:
    occurrences = F.col("_copies")
    quality_checks = {
        "null_key_rows": any_of(
            F.col(key).isNull() for key in ("position_date", account_col, security_col)
        ),
        "null_measure_rows": any_of(
            F.col(measure).isNull() for measure in ("units", "price", mv_col)
        ),
        "stale_rows": F.col("position_date") < F.col("snapshot_date"),
    }
    return (
        positions.groupBy(*map(quoted, positions.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy("snapshot_date", F.col(account_col).alias("account"))
        .agg(
            F.lit(feed).alias("feed"),
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            *[
                or_zero(F.sum(F.when(condition, occurrences))).alias(name)
                for name, condition in quality_checks.items()
            ],
        )
    )


def compute_position_feed_quality(lots: DataFrame, book: DataFrame) -> DataFrame:
    """Count duplicate rows, rows with nulls, stale rows and accounts missing since the previous day, per feed and day."""
    account_days = _aggregate_account_days(
        "custodian_lots", lots, "account_code", "security_id", "mv_local"
    ).unionByName(
        _aggregate_account_days("book_positions", book, "account", "instrument", "mv")
    )
    count_columns = [
        "row_count",
        "repeated_rows",
        "null_key_rows",
        "null_measure_rows",
        "stale_rows",
    ]
    totals = [F.sum(column).alias(column) for column in count_columns]
    last_seen = F.lag("snapshot_date").over(
        Window.partitionBy("account", "feed").orderBy("snapshot_date")
    )
    per_day = (
        account_days.withColumn("last_seen", last_seen)
        .groupBy("feed", "snapshot_date", "last_seen")
        .agg(*totals, F.count("account").alias("accounts"))
        .groupBy("feed", "snapshot_date")
        .agg(
            *totals,
            F.sum("accounts").alias("accounts"),
            F.max(F.struct("last_seen", "accounts")).alias("freshest"),
        )
    )
    # Missing accounts are the previous day's total minus the current accounts whose last_seen is that day.
    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    retained_count = F.when(
        F.col("freshest.last_seen") == F.lag("snapshot_date").over(feed_window),
        F.col("freshest.accounts"),
    )
    missing_count = F.lag("accounts", default=0).over(feed_window) - or_zero(
        retained_count
    )
    return per_day.withColumn("vanished_accounts", missing_count).drop("freshest")


def estimate_distinct_holdings(lots: DataFrame) -> DataFrame:
    """Estimate the distinct accounts, securities and holdings per day, and the cumulative distinct holdings.

    A single pass builds small HyperLogLog sketches per day. The cumulative count is their running union.
    """

    def build_sketch(*columns: str) -> Column:
        all_non_null = all_of(F.col(column).isNotNull() for column in columns)
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _HLL_LG_CONFIG_K
        )

    per_day = lots.groupBy("snapshot_date").agg(
        F.count("*").alias("lots"),
        F.hll_sketch_estimate(build_sketch("account_code")).alias("accounts"),
        F.hll_sketch_estimate(build_sketch("security_id")).alias("securities"),
        build_sketch("account_code", "security_id").alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("snapshot_date"))
    return per_day.withColumns(
        {
            "holdings": F.hll_sketch_estimate("sketch"),
            "holdings_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")
