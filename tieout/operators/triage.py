"""Prioritize a single day's breaks and classify their likely causes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import (
    Amount,
    try_to_decimal,
    exact_sum,
    finite_or_null,
    or_zero,
    round_half_even,
)
from tieout.functions.securities import to_custodian_id
from tieout.operators.hierarchy import get_account_custodians
from tieout.operators.joins import lookup
from tieout.operators.load_audit import count_main_leg_loads
from tieout.operators.market_data import latest_rates
from tieout.operators.positions import HOLDING_KEY, is_break, drop_null_holding_keys
from tieout.settings import DEFAULT_RULES, ReconRules

BREAK_CAUSES = (
    "date_mismatch",
    "custodian_only",
    "book_only",
    "split_price",
    "units",
    "price",
    "value",
)


def get_broken_holdings(recon: DataFrame) -> DataFrame:
    """Return one row per broken holding, with its maximum market value difference."""
    return (
        drop_null_holding_keys(recon.where(is_break()))
        .groupBy(*HOLDING_KEY)
        .agg(F.max("mv_diff").alias("mv_diff"))
    )


def compute_unit_gaps(recon: DataFrame) -> DataFrame:
    """Compute ``surplus`` (book minus custodian units) for unit breaks whose holding has a single recon row.

    ``surplus`` is an exact decimal. ``surplus_units`` is the same value as a double, and is the only one
    populated when a position overflows the decimal type.
    """
    book_units = F.col("units_book")
    custodian_units = F.col("units_custodian")
    return (
        drop_null_holding_keys(recon)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.count("*").alias("recon_rows"),
            F.bool_and("units_reconciled").alias("units_reconciled"),
            F.max("units_book").alias("units_book"),
            F.max("units_custodian").alias("units_custodian"),
        )
        .where("recon_rows = 1 and not units_reconciled")
        .withColumn(
            "surplus", try_to_decimal(book_units) - try_to_decimal(custodian_units)
        )
        .withColumn(
            "surplus_units",
            F.coalesce(
                F.col("surplus").cast("double"),
                finite_or_null(book_units - custodian_units),
            ),
        )
        .select(*HOLDING_KEY, "surplus", "surplus_units")
    )


def _decimal_units_tolerance(rules: ReconRules) -> Column:
    return F.lit(Decimal(str(rules.units_tolerance)))


def likely_cause() -> Column:
    """Build an aggregate expression that returns the first of ``BREAK_CAUSES`` matching a holding's recon rows."""

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    def has_no_position(side: str) -> Column:
        return F.bool_and(
            (or_zero(f"units_{side}") == 0) & (or_zero(f"mv_{side}") == 0)
        )

    has_partial_dates = F.count("position_date").between(1, F.count("*") - 1)
    cause_conditions = {
        "date_mismatch": has_multiple_values("position_date") | has_partial_dates,
        "custodian_only": has_no_position("book"),
        "book_only": has_no_position("custodian"),
        "split_price": has_multiple_values("price_custodian"),
        "units": ~F.bool_and("units_reconciled"),
        "price": ~F.bool_and("price_reconciled"),
    }
    return first_matching_label(cause_conditions, "value")


def classify_break_causes(recon: DataFrame) -> DataFrame:
    """Classify each broken holding by its most likely cause, based on all of its recon rows."""
    return (
        drop_null_holding_keys(recon)
        .groupBy(*HOLDING_KEY)
        .agg(
            likely_cause().alias("cause"),
            F.count("*").alias("recon_rows"),
            F.max("mv_diff").alias("max_mv_diff"),
            F.bool_or(is_break()).alias("broken"),
        )
        .where("broken")
        .drop("broken")
    )


def compute_household_exposure(
    recon: DataFrame,
    households: DataFrame,
    instruments: DataFrame,
    fx_rates: DataFrame,
    day: date,
) -> DataFrame:
    """Sum the unreconciled market value per household, in USD at the latest valid FX rate as of ``day``."""
    currencies = instruments.select(
        F.col("instrument_id").alias("security_id"), "currency"
    ).distinct()
    breaks = lookup(get_broken_holdings(recon), currencies, ["security_id"])
    breaks = lookup(breaks, latest_rates(fx_rates, "USD", day), ["currency"])
    diff_usd = F.col("mv_diff") / F.when(F.col("currency") == "USD", 1.0).otherwise(
        F.col("rate")
    )
    account_totals = breaks.groupBy("account_id").agg(
        F.count("*").alias("breaks"),
        F.count_if(diff_usd.isNull()).alias("unconverted"),
        F.sum(diff_usd).alias("usd"),
    )
    return (
        lookup(account_totals, households, ["account_id"])
        .groupBy("household_id")
        .agg(
            F.sum("breaks").alias("breaks"),
            F.count("*").alias("accounts"),
            F.sum("unconverted").alias("unconverted"),
            or_zero(F.sum("usd")).alias("exposure_usd"),
        )
    )


def get_top_breaks(recon: DataFrame, accounts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each custodian's ``top_n`` breaks by market value difference.

    Spark turns the rank filter into a per-task limit, so a custodian's breaks are not all shuffled to one task.
    """
    rank_window = Window.partitionBy("custodian").orderBy(
        F.desc("mv_diff"), *HOLDING_KEY
    )
    return (
        lookup(
            get_broken_holdings(recon), get_account_custodians(accounts), ["account_id"]
        )
        .select(
            "custodian",
            F.row_number().over(rank_window).alias("place"),
            *HOLDING_KEY,
            "mv_diff",
        )
        .where(F.col("place") <= top_n)
    )


def find_offsetting_breaks(
    gaps: DataFrame, households: DataFrame, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs of ``compute_unit_gaps`` rows in the same household and security that offset within tolerance.

    Gaps are binned with the tolerance as the bin width and joined only to the same or adjacent bins, so the
    cost scales with the number of matches rather than quadratically with household size. A gap that overflows
    the decimal type matches only its exact negation.
    """
    tolerance = _decimal_units_tolerance(rules)
    binned = lookup(gaps, households, ["account_id"], "inner").withColumn(
        "band",
        F.coalesce(
            F.call_function("div", F.abs("surplus"), tolerance),
            F.hash(F.abs("surplus_units")),
        ),
    )

    def select_side(prefix: str, condition: Column, bin_id: Column) -> DataFrame:
        suffixes = {
            "account_id": "account",
            "surplus": "surplus",
            "surplus_units": "units",
        }
        side_columns = [
            F.col(column).alias(f"{prefix}_{suffix}")
            for column, suffix in suffixes.items()
        ]
        return binned.where(condition).select(
            "household_id", "security_id", *side_columns, bin_id.alias("band")
        )

    overages = select_side("over", F.col("surplus_units") > 0, F.col("band"))
    shortfalls = select_side(
        "under",
        F.col("surplus_units") < 0,
        F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)),
    )
    is_close = F.abs(F.col("over_surplus") + F.col("under_surplus")) < tolerance
    return (
        lookup(overages, shortfalls, ["household_id", "security_id", "band"], "inner")
        .where(F.coalesce(is_close, F.col("over_units") == -F.col("under_units")))
        .select(
            "household_id",
            "security_id",
            "over_account",
            "under_account",
            "over_units",
            "under_units",
        )
    )


def explain_unit_breaks(
    gaps: DataFrame,
    transactions: DataFrame,
    book_transactions: DataFrame,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Check whether each ``compute_unit_gaps`` row is explained by transactions dropped or duplicated on load.

    ``transactions`` holds the current version of each custodian transaction.
    """
    join_keys = ["account_id", "security_id1"]
    missing_units = Amount.of("quantity", times=F.col("missing_loads"))
    load_errors = (
        lookup(
            transactions, count_main_leg_loads(book_transactions), ["transaction_guid"]
        )
        .withColumns(
            {"account_id": F.col("account_code"), "missing_loads": 1 - or_zero("loads")}
        )
        .where("missing_loads != 0")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("suspects"), *missing_units.total().columns("expected"))
    )
    gaps = gaps.withColumn(
        "security_id1", to_custodian_id(F.col("security_id"), rules.cash_id)
    )
    gap = -F.col("surplus")
    expected = Amount.stored("expected").or_zero()
    suspect_count = or_zero("suspects")
    gap_units = 0 - F.col("surplus_units")
    expected_gap = expected.to_double()
    is_close = F.when(
        expected.is_exact(),
        F.abs(gap - expected.exact) < _decimal_units_tolerance(rules),
    )
    return lookup(gaps, load_errors, join_keys).select(
        *HOLDING_KEY,
        gap_units.alias("gap_units"),
        expected_gap.alias("expected_gap"),
        suspect_count.alias("suspects"),
        ((suspect_count > 0) & F.coalesce(is_close, gap_units == expected_gap)).alias(
            "explained"
        ),
    )


def find_suspected_splits(
    recon: DataFrame, min_change: float = 0.05, value_tolerance: float = 0.01
) -> DataFrame:
    """Find likely stock splits, where the custodian's units and price differ from the book's by inverse ratios.

    Returns one row per security and ``split_ratio``, with the number of accounts and the book units to adjust.
    """
    units_ratio = F.try_divide("units_custodian", "units_book")
    value_ratio = units_ratio * F.try_divide("price_custodian", "price_book")
    return (
        drop_null_holding_keys(recon)
        .where(~F.col("units_reconciled") & (F.abs(units_ratio - 1) >= min_change))
        .where((units_ratio > 0) & (F.abs(value_ratio - 1) <= value_tolerance))
        .groupBy(
            "security_id",
            round_half_even(units_ratio, 3).alias("split_ratio"),
            "account_id",
        )
        .agg(F.max("units_book").alias("units_book"))
        .groupBy("security_id", "split_ratio")
        .agg(
            F.count("*").alias("accounts"), exact_sum("units_book").alias("units_book")
        )
    )
