"""Jobs that prioritize a day's breaks and identify their likely root causes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import spelling, triage
from tieout.operators.hierarchy import get_account_households
from tieout.operators.transactions import get_current_transactions
from tieout.plans.daily import reconcile_day, resolve_run_day
from tieout.plans.summaries import read_master_tables
from tieout.settings import DEFAULT_RULES, ReconRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import (
    BOOK_POSITIONS,
    BOOK_TRANSACTIONS,
    CUSTODIAN_ACCOUNTS,
    CUSTODIAN_LOTS,
    CUSTODIAN_SECURITIES,
    CUSTODIAN_TRANSACTIONS,
    FX_RATES,
    INSTRUMENTS,
)
from tieout.storage.scratch import materialize


def break_causes(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Classify the day's position breaks by likely cause."""
    return triage.classify_break_causes(
        reconcile_day(FeedReader.of(spark, data), day, rules)
    )


def household_break_exposure(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the unreconciled market value per household, in USD."""
    feeds = FeedReader.of(spark, data)
    recon_df = reconcile_day(feeds, day, rules)
    households_df = get_account_households(*read_master_tables(feeds, day))
    instruments_df = feeds.read(INSTRUMENTS)
    fx_rates_df = feeds.read(FX_RATES)
    return triage.compute_household_exposure(
        recon_df,
        households_df,
        instruments_df,
        fx_rates_df,
        resolve_run_day(feeds, day),
    )


def top_breaks_per_custodian(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    per_custodian: int = 20,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the day's largest breaks per custodian for review."""
    feeds = FeedReader.of(spark, data)
    return triage.get_top_breaks(
        reconcile_day(feeds, day, rules),
        feeds.latest(CUSTODIAN_ACCOUNTS, day),
        per_custodian,
    )


def offsetting_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Find offsetting unit breaks within a household, which suggest a holding booked to the wrong account."""
    feeds = FeedReader.of(spark, data)
    unit_gaps_df = materialize(
        triage.compute_unit_gaps(reconcile_day(feeds, day, rules))
    )
    return triage.find_offsetting_breaks(
        unit_gaps_df, get_account_households(*read_master_tables(feeds, day)), rules
    )


def explain_unit_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Identify which of the day's unit breaks are fully explained by missing or duplicate transaction loads."""
    feeds = FeedReader.of(spark, data)
    unit_gaps_df = triage.compute_unit_gaps(reconcile_day(feeds, day, rules))
    transactions_df = get_current_transactions(feeds.read(CUSTODIAN_TRANSACTIONS))
    return triage.explain_unit_breaks(
        unit_gaps_df, transactions_df, feeds.read(BOOK_TRANSACTIONS), rules
    )


def suspected_splits(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Find likely unbooked stock splits and their ratios, so that one booking can resolve many breaks."""
    return triage.find_suspected_splits(
        reconcile_day(FeedReader.of(spark, data), day, rules)
    )


def misspelt_holdings(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Find breaks caused by case or whitespace differences in IDs, and flag whether that is the only cause."""
    feeds = FeedReader.of(spark, data)
    input_dfs = feeds.read_all(
        BOOK_POSITIONS,
        CUSTODIAN_LOTS,
        CUSTODIAN_SECURITIES,
        days=[resolve_run_day(feeds, day)],
    )
    return spelling.find_misspelt_holdings(*input_dfs, rules)
