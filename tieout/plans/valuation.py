"""Jobs that value transfers, aggregate them and reconcile them against other records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import flows, valuation
from tieout.operators.hierarchy import get_account_households
from tieout.operators.nav_history import filter_account_nav, clean_nav
from tieout.plans.summaries import read_master_tables
from tieout.settings import BASE_ENVIRONMENT, DEFAULT_VALUATION_RULES, ValuationRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import (
    BOOK_TRANSACTIONS,
    FX_RATES,
    INSTRUMENTS,
    NAV_HISTORY,
    SECURITY_PRICES,
)
from tieout.storage.reports import ReportSpec, ReportFolder

TRANSFER_VALUES_REPORT = ReportSpec(
    "transfer_values",
    ["trade_date", "transaction_id"],
    {
        **BOOK_TRANSACTIONS.titles,
        "security_name": "Security Name",
        "security_currency": "Security Currency",
        "cross_rate": "USD/CAD",
        "uom": "UoM",
        "market_price": "Market Price",
        "value_trade": "TransferValueTradeCurrency",
        "value_cad": "TransferValueCAD",
        "value_usd": "TransferValueUSD",
    },
)


def _read_valued_transfers(
    feeds: FeedReader, base_currency: str, rules: ValuationRules
) -> DataFrame:
    input_dfs = feeds.read_all(
        BOOK_TRANSACTIONS, INSTRUMENTS, SECURITY_PRICES, FX_RATES
    )
    return valuation.value_transfers(*input_dfs, base_currency, rules)


def value_transfers(
    spark: SparkSession,
    data: FeedSource,
    *,
    base_currency: str = "USD",
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the signed value of each cash or security transfer in trade currency, CAD and USD.

    ``base_currency`` is the base currency of the firm's FX rates. Writes the ``transfer_values`` report.
    """
    valued_df = _read_valued_transfers(
        FeedReader.of(spark, data), base_currency, valuation_rules
    ).drop("fx_defaulted")
    return ReportFolder(spark, output_dir).publish(TRANSFER_VALUES_REPORT, valued_df)


def value_transfers_cad_base(
    spark: SparkSession,
    data: FeedSource,
    *,
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Value transfers for a firm whose FX rates use CAD as the base currency."""
    return value_transfers(
        spark,
        data,
        base_currency="CAD",
        valuation_rules=valuation_rules,
        output_dir=output_dir,
    )


def valuation_gaps(
    spark: SparkSession,
    data: FeedSource,
    *,
    base_currency: str = "USD",
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES,
) -> DataFrame:
    """List transfers whose value is missing or uses a default FX rate, with the reasons."""
    return valuation.find_valuation_gaps(
        _read_valued_transfers(
            FeedReader.of(spark, data), base_currency, valuation_rules
        )
    )


def household_monthly_flows(
    spark: SparkSession,
    data: FeedSource,
    *,
    base_currency: str = "USD",
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES,
) -> DataFrame:
    """Aggregate inflows and outflows by household and month, with a cumulative net flow."""
    feeds = FeedReader.of(spark, data)
    households_df = get_account_households(*read_master_tables(feeds))
    return flows.compute_household_monthly_flows(
        _read_valued_transfers(feeds, base_currency, valuation_rules), households_df
    )


def transfers_vs_nav_deposits(
    spark: SparkSession,
    data: FeedSource,
    *,
    base_currency: str = "USD",
    environment: str = BASE_ENVIRONMENT,
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES,
) -> DataFrame:
    """Reconcile each account's cash transfers against the net deposits reported in its NAV history."""
    feeds = FeedReader.of(spark, data)
    account_nav_df = filter_account_nav(clean_nav(feeds.read(NAV_HISTORY)), environment)
    return flows.reconcile_flows_with_nav(
        _read_valued_transfers(feeds, base_currency, valuation_rules), account_nav_df
    )


def internal_transfer_imbalances(
    spark: SparkSession,
    data: FeedSource,
    *,
    base_currency: str = "USD",
    valuation_rules: ValuationRules = DEFAULT_VALUATION_RULES,
) -> DataFrame:
    """Find internal transfers whose sending and receiving legs are incomplete or don't net to zero."""
    return flows.find_internal_imbalances(
        _read_valued_transfers(
            FeedReader.of(spark, data), base_currency, valuation_rules
        )
    )


def linked_account_groups(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Group accounts connected by internal transfers so that they can be reconciled together."""
    return flows.group_linked_accounts(
        FeedReader.of(spark, data).read(BOOK_TRANSACTIONS)
    )
