"""Position and break counts per account, client and household."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import all_of, any_of, first_matching_label
from tieout.functions.numbers import abs_diff, or_zero, within_tolerance
from tieout.functions.securities import NON_MARKETABLE
from tieout.operators.hierarchy import HIERARCHY_COLUMNS
from tieout.operators.joins import lookup, lookup_all
from tieout.storage.scratch import materialize

SUMMARY_METRICS = ("units", "price", "mv")

LEVEL_KEYS = {
    "accounts": HIERARCHY_COLUMNS,
    "clients": ["client_id", "household_id"],
    "households": ["household_id"],
}

# Summary reports use a different label for this category.
_CATEGORY_LABELS = {NON_MARKETABLE: "Non-marketable"}


def get_count_columns(metrics: Sequence[str] = SUMMARY_METRICS) -> list[str]:
    """Return the names of the count columns produced by ``count_breaks``, in report order."""
    return ["positions", *[f"{metric}_breaks" for metric in metrics], "any_breaks"]


def count_breaks(
    recon: DataFrame, keys: Sequence[str], metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Count positions and breaks per metric, grouped by ``keys`` and excluding rows with a null account.

    Each metric needs a ``<metric>_reconciled`` column. ``any_breaks`` always covers units, price and market value.
    """
    break_conditions = {
        metric: ~F.col(f"{metric}_reconciled")
        for metric in (*SUMMARY_METRICS, *metrics)
    }
    return (
        recon.where("account_id is not null")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("positions"),
            *[
                F.count_if(break_conditions[metric]).alias(f"{metric}_breaks")
                for metric in metrics
            ],
            F.count_if(
                any_of(break_conditions[metric] for metric in SUMMARY_METRICS)
            ).alias("any_breaks"),
        )
    )


def fill_missing_categories(
    counts: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Return one row per account and observed category, filling missing counts with zero.

    The distinct categories are few, so they are collected to the driver.
    """
    categories = sorted(
        category for (category,) in counts.select("category").distinct().collect()
    )
    category_counts = F.try_element_at("by_category", "category")
    return (
        counts.groupBy("account_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("category", F.struct(*count_columns)))
            ).alias("by_category")
        )
        .withColumn("category", F.explode(F.lit(categories).cast("array<string>")))
        .select(
            "account_id",
            "category",
            *[or_zero(category_counts[name]).alias(name) for name in count_columns],
        )
    )


def summarize_by_category(
    recon: DataFrame, hierarchy: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Return counts per account and security category, repeated for each of the account's hierarchy rows."""
    counts = count_breaks(recon, ["account_id", "category"], metrics).replace(
        _CATEGORY_LABELS, subset="category"
    )
    filled = fill_missing_categories(materialize(counts), get_count_columns(metrics))
    return lookup_all(filled, hierarchy, ["account_id"]).select(
        *HIERARCHY_COLUMNS, "category", *get_count_columns(metrics)
    )


def _count_breaks_with_hierarchy(
    recon: DataFrame, hierarchy: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    joined = lookup(
        hierarchy, count_breaks(recon, ["account_id"], metrics), ["account_id"], "inner"
    )
    return joined.withColumns(
        {name: F.col(name) * F.col("copies") for name in get_count_columns(metrics)}
    )


def roll_up_breaks(
    recon: DataFrame, hierarchy: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS
) -> DataFrame:
    """Roll up counts to all three levels of a ``build_weighted_hierarchy`` result in a single aggregation.

    Each level excludes rows with a null in its own keys, so an account without a custodian is omitted
    at the account level but still counts towards its client and household.
    """

    def is_valid_level_row(keys: Sequence[str]) -> Column:
        rolled_up = [
            F.grouping(column) == 1
            for column in HIERARCHY_COLUMNS
            if column not in keys
        ]
        return all_of([*rolled_up, *[F.col(key).isNotNull() for key in keys]])

    level_conditions = {
        level: is_valid_level_row(keys) for level, keys in LEVEL_KEYS.items()
    }
    return (
        _count_breaks_with_hierarchy(recon, hierarchy, metrics)
        .groupingSets(list(LEVEL_KEYS.values()), *HIERARCHY_COLUMNS)
        .agg(
            first_matching_label(level_conditions).alias("entity_level"),
            *[F.sum(name).alias(name) for name in get_count_columns(metrics)],
        )
        .where("entity_level is not null")
        .select("entity_level", *HIERARCHY_COLUMNS, *get_count_columns(metrics))
    )


def select_rollup_level(rollups: DataFrame, level: str) -> DataFrame:
    """Select one level of the ``roll_up_breaks`` output and drop the key columns it does not use."""
    unused_keys = [
        column for column in HIERARCHY_COLUMNS if column not in LEVEL_KEYS[level]
    ]
    return rollups.where(F.col("entity_level") == level).drop(
        "entity_level", *unused_keys
    )


def what_if(
    recon: DataFrame,
    hierarchy: DataFrame,
    mv_tolerance: float,
    metrics: Sequence[str] = SUMMARY_METRICS,
) -> DataFrame:
    """Recompute the household level of ``roll_up_breaks``, applying ``mv_tolerance`` to unrounded market values."""
    difference = abs_diff(or_zero("mv_book"), or_zero("mv_custodian"))
    simulated_recon = recon.withColumn(
        "mv_reconciled", within_tolerance(difference, mv_tolerance)
    )
    return (
        _count_breaks_with_hierarchy(
            simulated_recon, hierarchy.where("household_id is not null"), metrics
        )
        .groupBy("household_id")
        .agg(*[F.sum(name).alias(name) for name in get_count_columns(metrics)])
    )
