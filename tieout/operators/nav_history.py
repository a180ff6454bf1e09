"""Deduplicate, validate and reconcile saved NAV histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.errors import FeedError
from tieout.functions.dates import month_start
from tieout.functions.logic import all_of
from tieout.functions.numbers import MONEY_PLACES, Amount, or_zero
from tieout.operators.joins import semi_join, lookup
from tieout.sources.schemas import MAX_NAV_MEASURES, NAV_MEASURES

ENTITY_KEY_COLUMNS = ["environment", "entity_level", "entity_key"]
NAV_KEY = [*ENTITY_KEY_COLUMNS, "nav_date"]

# Files with this tag in their name are earlier concatenations of the entity files and duplicate their rows.
COMBINED_FILE_TAG = "concatenated"


def exclude_combined_files(nav: DataFrame) -> DataFrame:
    """Drop rows from combined files, keeping only those from per-entity files."""
    return nav.where(~F.col("file_name").contains(COMBINED_FILE_TAG))


def collect_distinct_measures(measure_names: DataFrame) -> list[tuple[str, ...]]:
    """Collect the distinct non-null rows of a DataFrame of measure names as sorted tuples."""
    distinct_rows = measure_names.dropna().distinct().take(MAX_NAV_MEASURES + 1)
    if len(distinct_rows) > MAX_NAV_MEASURES:
        raise FeedError(
            f"The NAV histories name more than {MAX_NAV_MEASURES} different columns."
        )
    return sorted(map(tuple, distinct_rows))


def _has_key() -> Column:
    return F.col("entity_key").isNotNull() & F.col("nav_date").isNotNull()


def check_nav_consistency(nav: DataFrame) -> DataFrame:
    """Aggregate to one row per environment, entity and date, with an ``agree`` flag set if all its rows match."""

    def is_consistent(measure: str) -> Column:
        return F.expr(
            f"count({measure}) = 0 or (count({measure}) = count(*) and min({measure}) = max({measure}))"
        )

    return (
        exclude_combined_files(nav)
        .where(_has_key())
        .groupBy(*NAV_KEY)
        .agg(
            *[F.max(m).alias(m) for m in NAV_MEASURES],
            all_of(map(is_consistent, NAV_MEASURES)).alias("agree"),
        )
    )


def filter_consistent_nav(checked_nav: DataFrame) -> DataFrame:
    """Return the ``check_nav_consistency`` rows that have no conflicting values."""
    return checked_nav.where("agree").drop("agree")


def clean_nav(nav: DataFrame) -> DataFrame:
    """Deduplicate to one row per environment, entity and date, dropping keys with conflicting values."""
    return filter_consistent_nav(check_nav_consistency(nav))


def get_rejected_nav(nav: DataFrame, checked_nav: DataFrame) -> DataFrame:
    """Return the rows that ``clean_nav`` rejects, with a ``reason`` column."""
    entity_nav = exclude_combined_files(nav)
    conflicting = semi_join(
        entity_nav, checked_nav.where("not agree"), NAV_KEY
    ).withColumn("reason", F.lit("conflicting"))
    missing_key_reason = F.when(
        F.col("entity_key").isNull(), "no_entity_key"
    ).otherwise("no_nav_date")
    return (
        entity_nav.where(~_has_key())
        .withColumn("reason", missing_key_reason)
        .unionByName(conflicting)
    )


def filter_account_nav(cleaned_nav: DataFrame, environment: str) -> DataFrame:
    """Filter to one environment's account-level histories, excluding clients and households."""
    return cleaned_nav.where(
        (F.col("environment") == environment) & (F.col("entity_level") == "accounts")
    )


def unpivot_measures(nav: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and measure, keeping null values."""
    return exclude_combined_files(nav).unpivot(
        NAV_KEY, list(NAV_MEASURES), "measure", "measure_value"
    )


def find_roll_forward_breaks(cleaned_nav: DataFrame, threshold: float = 1) -> DataFrame:
    """Find months whose closing value differs from the previous month's close plus net additions and gain."""
    entity_window = Window.partitionBy(*ENTITY_KEY_COLUMNS).orderBy("nav_date")
    is_consecutive_month = F.add_months(
        month_start(F.lag("nav_date").over(entity_window)), 1
    ) == month_start("nav_date")
    closing, opening, additions, gain = (
        Amount.of(column, MONEY_PLACES)
        for column in ("closing_value", "opening_value", "net_additions", "gain")
    )
    residual = closing - opening - additions - gain
    return (
        cleaned_nav.withColumnRenamed("market_value_eop", "closing_value")
        .withColumn(
            "opening_value",
            F.when(is_consecutive_month, F.lag("closing_value").over(entity_window)),
        )
        .where(residual.exceeds(threshold))
        .select(
            *NAV_KEY,
            "opening_value",
            "closing_value",
            residual.to_double().alias("residual"),
        )
    )


def reconcile_with_account_totals(
    cleaned_nav: DataFrame, hierarchy: DataFrame, threshold: float = 1
) -> DataFrame:
    """Compare each client's and household's reported value with the sum of its accounts' values."""
    market_values = cleaned_nav.where("market_value_eop is not null").select(
        *NAV_KEY, F.col("market_value_eop").alias("value")
    )
    account_parents = (
        hierarchy.selectExpr(
            "account_id",
            "stack(2, 'clients', client_id, 'households', household_id) as (entity_level, entity_key)",
        )
        .dropna()
        .distinct()
    )
    accounts = market_values.where("entity_level = 'accounts'").selectExpr(
        "environment", "entity_key as account_id", "nav_date", "value"
    )
    value = Amount.of("value", MONEY_PLACES)
    accounts_value = Amount.stored("summed", MONEY_PLACES).or_zero()
    account_totals = (
        lookup(accounts, account_parents, ["account_id"], "inner")
        .groupBy(*NAV_KEY)
        .agg(*value.total().columns("summed"), F.count("*").alias("accounts_found"))
    )
    difference = value - accounts_value
    return (
        market_values.where("entity_level in ('clients', 'households')")
        .join(account_totals, NAV_KEY, "left")
        .select(
            *NAV_KEY,
            F.col("value").alias("reported_value"),
            accounts_value.to_double().alias("accounts_value"),
            or_zero("accounts_found").alias("accounts_found"),
            difference.to_double().alias("difference"),
            difference.exceeds(threshold).alias("is_break"),
        )
    )
