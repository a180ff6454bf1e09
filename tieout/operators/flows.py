"""Aggregations and reconciliation checks for valued transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import month_start
from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import MONEY_PLACES, Amount, exact_sum
from tieout.operators.components import connected_components
from tieout.operators.joins import lookup
from tieout.operators.valuation import CASH_ROUTES


def compute_household_monthly_flows(
    valued_transfers: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute each household's monthly inflow, outflow and cumulative net flow in CAD."""
    value = F.col("value_cad")
    net = Amount.stored("net", MONEY_PLACES)
    transfers = valued_transfers.where("trade_date is not null").withColumnRenamed(
        "custodian_account_id", "account_id"
    )
    cumulative_window = Window.partitionBy("household_id").orderBy("month_start")
    return (
        lookup(transfers, households, ["account_id"])
        .groupBy("household_id", month_start("trade_date").alias("month_start"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(value.isNull()).alias("unvalued"),
            exact_sum(F.when(value > 0, value), MONEY_PLACES).alias("inflow_cad"),
            exact_sum(F.when(value < 0, value), MONEY_PLACES).alias("outflow_cad"),
            *Amount.of(value, MONEY_PLACES).total().columns("net"),
        )
        .withColumns(
            {
                "net_cad": net.to_double(),
                "cumulative_cad": net.sum(over=cumulative_window).to_double(),
            }
        )
        .drop(net.exact, net.excess)
    )


def reconcile_flows_with_nav(
    valued_transfers: DataFrame, account_nav: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Compare each account's monthly cash transfers with the net deposits in its cleaned NAV history."""
    join_keys = ["account_id", "month_start"]
    monthly_transfers = (
        valued_transfers.where(F.col("route").isin(*CASH_ROUTES))
        .where("custodian_account_id is not null and trade_date is not null")
        .groupBy(
            F.col("custodian_account_id").alias("account_id"),
            month_start("trade_date").alias("month_start"),
        )
        .agg(
            *Amount.of("value_cad", MONEY_PLACES).total().columns("transfers"),
            F.bool_or(F.col("value_cad").isNull()).alias("has_unvalued"),
        )
    )
    monthly_deposits = account_nav.groupBy(
        F.col("entity_key").alias("account_id"),
        month_start("nav_date").alias("month_start"),
    ).agg(*Amount.of("net_deposits", MONEY_PLACES).sum().columns("deposits"))
    transfers, deposits = (
        Amount.stored(name, MONEY_PLACES) for name in ("transfers", "deposits")
    )
    difference = deposits - transfers
    status_conditions = {
        "no_nav": deposits.exact.isNull(),
        "unvalued": F.col("has_unvalued"),
        "break": difference.exceeds(tolerance),
    }
    return monthly_transfers.join(monthly_deposits, join_keys, "left").select(
        *join_keys,
        transfers.to_double().alias("transfers_cad"),
        deposits.to_double().alias("nav_deposits"),
        difference.to_double().alias("difference"),
        first_matching_label(status_conditions, "ok").alias("status"),
    )


def find_internal_imbalances(
    valued_transfers: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Return the internal transfers that have a missing, extra or unvalued leg, or don't net to zero in USD."""
    transaction_type = F.col("transaction_type")
    out_legs = F.count_if(transaction_type.endswith("-out"))
    in_legs = F.count_if(transaction_type.endswith("-in"))
    net_usd = Amount.of("value_usd", MONEY_PLACES).total()
    problem_conditions = {
        "missing_leg": F.least(out_legs, in_legs) == 0,
        "extra_leg": F.greatest(out_legs, in_legs) > 1,
        "unvalued": F.bool_or(F.col("value_usd").isNull()),
        "unbalanced": net_usd.exceeds(tolerance),
    }
    return (
        valued_transfers.where(
            F.col("transfer_ref").isNotNull() & transaction_type.startswith("internal-")
        )
        .groupBy("transfer_ref")
        .agg(
            out_legs.alias("out_legs"),
            in_legs.alias("in_legs"),
            net_usd.to_double().alias("net_usd"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            first_matching_label(problem_conditions).alias("problem"),
        )
        .where("problem is not null")
    )


def group_linked_accounts(book_transactions: DataFrame) -> DataFrame:
    """Group the accounts that are connected by transfers, directly or transitively.

    Each leg is linked to the minimum account ID in its transfer rather than to every other leg, so the
    number of edges is linear in the number of legs.
    """
    legs = book_transactions.where(
        "is_cancelled = 'f' and transfer_ref is not null and custodian_account_id is not null"
    ).select("transfer_ref", F.col("custodian_account_id").alias("node"))
    min_accounts = legs.groupBy("transfer_ref").agg(F.min("node").alias("neighbour"))
    members = connected_components(
        lookup(legs, min_accounts, ["transfer_ref"], "inner").drop("transfer_ref")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"], "inner").selectExpr(
        "node as account_id", "group_id", "group_size"
    )
