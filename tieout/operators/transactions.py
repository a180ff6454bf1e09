"""Parse, validate and deduplicate raw custodian transactions into one current, typed row each."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import parse_date
from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import Amount
from tieout.functions.text import parse_number
from tieout.operators.series import build_calendar, with_calendar

ACCEPTED_TRANSACTIONS_SCHEMA = (
    "transaction_guid string, account_code string, security_id1 string, transaction_code string, trade_date date, "
    "quantity double, amount double, posted_at timestamp, snapshot_date date"
)
CURRENT_TRANSACTIONS_SCHEMA = (
    f"{ACCEPTED_TRANSACTIONS_SCHEMA}, first_seen date, deliveries bigint"
)

# The current version of a transaction is the one that sorts highest by these columns.
_PRECEDENCE_COLUMNS = (
    "posted_at",
    "snapshot_date",
    "amount",
    "quantity",
    "trade_date",
    "account_code",
    "security_id1",
    "transaction_code",
)


def _typed_fields() -> dict[str, Column]:
    return {
        "trade_date": parse_date(F.col("trade_date")),
        "quantity": parse_number(F.trim("quantity")),
        "amount": parse_number(F.trim("amount")),
    }


def _rejection_reason() -> Column:
    def is_blank(column: Column | str) -> Column:
        return F.coalesce(column, F.lit("")) == ""

    parsed = _typed_fields()
    return first_matching_label(
        {
            "no_guid": is_blank("transaction_guid"),
            "no_account": is_blank("account_code"),
            "bad_date": parsed["trade_date"].isNull(),
            "bad_quantity": parsed["quantity"].isNull(),
            "bad_amount": parsed["amount"].isNull() & ~is_blank(F.trim("amount")),
        }
    )


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Parse the date and numeric fields and add the rejection reason as ``problem`` (null for valid rows)."""
    return raw.withColumns({**_typed_fields(), "problem": _rejection_reason()}).select(
        "snapshot_date",
        "transaction_guid",
        "account_code",
        "security_id1",
        "transaction_code",
        "trade_date",
        "quantity",
        "amount",
        "posted_at",
        "problem",
    )


def get_accepted_transactions(raw: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with their fields parsed."""
    return validate_transactions(raw).where("problem is null").drop("problem")


def get_rejected_transactions(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and the rejection reason in ``problem``."""
    return raw.withColumn("problem", _rejection_reason()).where("problem is not null")


def to_versions(accepted: DataFrame, delivery_count: Column) -> DataFrame:
    """Convert each row from ``get_accepted_transactions`` into a version record for ``merge_versions``."""
    return accepted.withColumns(
        {
            "first_seen": F.col("snapshot_date"),
            "deliveries": delivery_count.cast("bigint"),
        }
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per transaction. The merge is associative, so it can run incrementally."""
    return (
        versions.groupBy("transaction_guid")
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("current"),
            F.min("first_seen").alias("first_seen"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("transaction_guid", "current.*", "first_seen", "deliveries")
    )


def get_current_transactions(raw: DataFrame) -> DataFrame:
    """Return the current version of each transaction, deduplicating resends and applying corrections."""
    return merge_versions(to_versions(get_accepted_transactions(raw), F.lit(1)))


def find_unit_roll_forward_breaks(
    lots: DataFrame, transactions: DataFrame, days: Sequence[date], tolerance: float
) -> DataFrame:
    """Find holdings whose change in units between consecutive snapshots is not explained by trades.

    Opening units, trades and closing units are unioned and aggregated in a single shuffle instead of joined.
    """
    holding_key = ["account_code", "security_id"]
    periods = build_calendar(lots.sparkSession, days).where("previous_day is not null")
    balances = with_calendar(lots, days).selectExpr(
        *holding_key,
        "units",
        "stack(2, 'opening', next_day, 'closing', nvl2(previous_day, snapshot_date, null)) as (role, snapshot_date)",
    )
    trade_days = periods.select(
        "snapshot_date",
        F.explode(F.sequence(F.date_add("previous_day", 1), "snapshot_date")).alias(
            "trade_date"
        ),
    )
    trades = (
        transactions.selectExpr(
            "account_code",
            "security_id1 as security_id",
            "quantity as units",
            "trade_date",
        )
        .join(trade_days, "trade_date")
        .select(*holding_key, "units", F.lit("traded").alias("role"), "snapshot_date")
    )
    roles = ("opening", "traded", "closing")
    totals = {
        role: Amount.of(F.when(F.col("role") == role, F.col("units"))).total()
        for role in roles
    }
    units = {role: Amount.stored(role) for role in roles}
    units["unexplained"] = units["closing"] - units["opening"] - units["traded"]
    return (
        balances.unionByName(trades)
        .where(
            "snapshot_date is not null and account_code is not null and security_id is not null"
        )
        .groupBy("snapshot_date", *holding_key)
        .agg(
            *[
                column
                for role, total in totals.items()
                for column in total.columns(role)
            ]
        )
        .where(units["unexplained"].reaches(tolerance))
        .select(
            "snapshot_date",
            *holding_key,
            *[
                amount.to_double().alias(f"{role}_units")
                for role, amount in units.items()
            ],
        )
    )
