"""Reconcile book positions against custodian positions and analyze the resulting breaks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import compact_date
from tieout.functions.numbers import abs_diff, exact_sum, or_zero, within_tolerance
from tieout.functions.securities import (
    BOOK_CASH_ID,
    NON_MARKETABLE,
    TRUE_PE,
    classify_security,
    to_book_id,
    to_custodian_id,
)
from tieout.functions.text import contains_text
from tieout.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    anti_join,
    find_hot_keys,
    lookup,
    salted_lookup,
    pair_up,
)
from tieout.settings import DEFAULT_RULES, ReconRules
from tieout.storage.scratch import materialize

HOLDING_KEY = ["account_id", "security_id"]
METRICS = ("units", "mv", "price")

_POSITION_KEY = [*HOLDING_KEY, "position_date", "snapshot_date"]

# Display attributes for cash, which override the security master.
_CASH_ATTRIBUTES = {
    "security_name": "US Dollar",
    "symbol": "cash",
    "security_type": "ca",
}

# The book and the custodian count units differently for these categories, so only market value is comparable.
_VALUE_ONLY_CATEGORIES = (TRUE_PE, NON_MARKETABLE)

_METRIC_FIELD_TYPES = {
    "book": "double",
    "custodian": "double",
    "diff": "double",
    "reconciled": "boolean",
}
RECON_COLUMNS = {
    "position_date": "date",
    **dict.fromkeys([*HOLDING_KEY, *_CASH_ATTRIBUTES, "category"], "string"),
    **{
        f"{metric}_{suffix}": data_type
        for metric in METRICS
        for suffix, data_type in _METRIC_FIELD_TYPES.items()
    },
}
RECON_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECON_COLUMNS.items()
)
BREAKS_SCHEMA = f"{RECON_SCHEMA}, reconciled boolean"


@cache
def is_break() -> Column:
    """Check whether a row is out of tolerance on units or market value. A price difference alone is not a break."""
    return ~(F.col("units_reconciled") & F.col("mv_reconciled"))


def drop_null_holding_keys(recon: DataFrame) -> DataFrame:
    """Drop rows with a null account ID or security ID."""
    return recon.where("account_id is not null and security_id is not null")


def get_open_book_positions(book: DataFrame) -> DataFrame:
    """Return open book positions, excluding sub-accounts. For cash, market value is set to units."""
    mv = F.when(F.col("instrument") == BOOK_CASH_ID, F.col("units")).otherwise(
        F.col("mv")
    )
    return (
        book.where((F.col("is_dead") == "f") & ~contains_text(F.col("account"), "_"))
        .select(
            "snapshot_date",
            "position_date",
            F.col("account").alias("account_id"),
            F.col("instrument").alias("security_id"),
            "scale",
            F.col("units").alias("units_book"),
            F.col("price").alias("price_book"),
            mv.alias("mv_book"),
        )
        .where("units_book is not null or mv_book is not null")
    )


def _map_lots_to_book_ids(lots: DataFrame, cash_id: str) -> DataFrame:
    return lots.where(
        "position_date is not null and account_code is not null and security_id is not null"
    ).select(
        "snapshot_date",
        "position_date",
        F.col("account_code").alias("account_id"),
        to_book_id(F.col("security_id"), cash_id).alias("security_id"),
        (F.col("security_id") == cash_id).alias("was_renamed"),
        or_zero("price").alias("price"),
        "units",
        F.col("mv_local").alias("mv"),
    )


@cache
def _sum_lots_where(lots_condition: str) -> Column:
    predicate = F.expr(lots_condition)
    sums = [
        exact_sum(F.when(predicate, F.col(measure))).alias(measure)
        for measure in ("units", "mv")
    ]
    return F.when(F.bool_or(predicate), F.struct(*sums))


def _sum_lots(lots: DataFrame) -> DataFrame:
    # Cash that the custodian lists under both its own ID and USD yields two positions, deduplicated to one
    # if they are equal. Computing both sums in a single aggregation avoids a second shuffle.
    group_keys = ["snapshot_date", "position_date", *HOLDING_KEY, "price"]
    return (
        lots.groupBy(*group_keys)
        .agg(
            _sum_lots_where("not was_renamed").alias("listed"),
            _sum_lots_where("was_renamed").alias("renamed"),
        )
        .selectExpr(
            *group_keys, "explode(array(listed, nullif(renamed, listed))) as position"
        )
        .where("position is not null")
        .select(*group_keys, "position.*")
    )


def consolidate_lots(
    lots: DataFrame, cash_id: str = DEFAULT_RULES.cash_id
) -> DataFrame:
    """Aggregate each day's lots into one position per holding and price, using book IDs."""
    return _sum_lots(_map_lots_to_book_ids(lots, cash_id))


def _prepare_security_master(securities: DataFrame) -> DataFrame:
    master = securities.withColumnRenamed("security_type_code", "security_type")
    security_columns = ["security_id", *_CASH_ATTRIBUTES]
    return (
        master.select("snapshot_date", *security_columns)
        .dropna(how="all", subset=security_columns)
        .distinct()
    )


def _with_security_attributes(positions: DataFrame, securities: DataFrame) -> DataFrame:
    is_cash = F.col("security_id") == BOOK_CASH_ID
    join_keys = ["security_id", "snapshot_date"]
    return (
        salted_lookup(
            positions,
            _prepare_security_master(securities),
            join_keys,
            "account_id",
            [BOOK_CASH_ID],
            nulls_match=True,
        )
        .withColumns(
            {
                name: F.when(is_cash, cash_value).otherwise(F.col(name))
                for name, cash_value in _CASH_ATTRIBUTES.items()
            }
        )
        .withColumn("category", classify_security(F.col("security_type")))
    )


@cache
def _judge(metric: str, tolerance: float) -> Mapping[str, Column]:
    book = or_zero(f"{metric}_book")
    custodian = or_zero(f"{metric}_custodian")
    if metric != "mv":
        is_comparable = ~F.col("category").isin(*_VALUE_ONLY_CATEGORIES)
        book = F.when(is_comparable, book)
        custodian = F.when(is_comparable, custodian)
    difference = abs_diff(book, custodian, places=2)
    return {
        f"{metric}_book": book,
        f"{metric}_custodian": custodian,
        f"{metric}_diff": difference,
        f"{metric}_reconciled": F.coalesce(
            within_tolerance(difference, tolerance), F.lit(True)
        ),
    }


def reconcile(
    book: DataFrame,
    lots: DataFrame,
    securities: DataFrame,
    rules: ReconRules = DEFAULT_RULES,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compare the book with the custodian on units, market value and price, for any number of days.

    Each ``snapshot_date`` is reconciled independently. A position found on only one side is compared with 0,
    and lots at different prices are each compared with the full book position. Rows with no units or market
    value on either side are dropped. Join keys with more than ``rows_per_piece`` rows are salted to handle skew.
    """
    open_positions = get_open_book_positions(book)
    lots = _map_lots_to_book_ids(lots, rules.cash_id)
    book_positions = open_positions.distinct()
    custodian_positions = _sum_lots(lots).withColumnsRenamed(
        {metric: f"{metric}_custodian" for metric in METRICS}
    )
    # Sample the raw rows first, which needs no shuffle. The aggregated sides can only have a hot key if the raw rows do.
    may_be_skewed = (
        find_hot_keys(open_positions, lots, _POSITION_KEY, rows_per_piece) is not None
    )
    hot_keys = (
        find_hot_keys(
            book_positions, custodian_positions, _POSITION_KEY, rows_per_piece
        )
        if may_be_skewed
        else None
    )
    positions = _with_security_attributes(
        pair_up(book_positions, custodian_positions, _POSITION_KEY, hot_keys),
        securities,
    )
    comparison_columns = {
        name: column
        for item in rules.tolerances.items()
        for name, column in _judge(*item).items()
    }
    is_held = (
        "units_book != 0 or units_custodian != 0 or mv_book != 0 or mv_custodian != 0"
    )
    return (
        positions.withColumns(comparison_columns)
        .where(is_held)
        .select("snapshot_date", *RECON_COLUMNS)
    )


def position_breaks(recon: DataFrame) -> DataFrame:
    """Return the reconciliation rows that are out of tolerance on units or market value."""
    return recon.where(is_break()).withColumn("reconciled", F.lit(False))


def new_breaks(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return current breaks for holdings that had no previous break, regardless of break size."""
    return anti_join(current, previous, HOLDING_KEY, nulls_match=True)


def compute_break_delta(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return new breaks with their current values and fixed breaks with their previous values."""
    new = new_breaks(current, previous).select(F.lit("new").alias("movement"), "*")
    fixed = new_breaks(previous, current).select(F.lit("fixed").alias("movement"), "*")
    return new.unionByName(fixed)


def find_newly_broken_holdings(recon: DataFrame, day: date) -> DataFrame:
    """Find holdings whose first break in ``recon`` occurs on ``day``."""
    first_break_dates = (
        recon.where(is_break())
        .groupBy(*HOLDING_KEY)
        .agg(F.min("snapshot_date").alias("since"))
    )
    return first_break_dates.where(F.col("since") == day).select(*HOLDING_KEY)


def build_break_drilldown(
    breaks: DataFrame, history: DataFrame, security_column: str, cash_id: str
) -> DataFrame:
    """Return the raw custodian rows for holdings with breaks, with each row's file date as ``source``."""
    break_keys = breaks.select(
        F.col("account_id").alias("account_code"),
        to_custodian_id(F.col("security_id"), cash_id).alias(security_column),
    )
    # Materialize the keys so their size is known up front; the history is shuffled only if they are too large to broadcast.
    matched_rows = lookup(
        history,
        materialize(break_keys.distinct()),
        break_keys.columns,
        "left_semi",
        nulls_match=True,
    )
    return matched_rows.withColumn("source", compact_date("snapshot_date")).drop(
        "snapshot_date"
    )


def compute_daily_totals(lots: DataFrame) -> DataFrame:
    """Aggregate lot count, units and market value per holding and day, using custodian IDs."""
    return (
        lots.where("account_code != '' and security_id != ''")
        .groupBy("snapshot_date", "account_code", "security_id")
        .agg(
            F.count("*").alias("lots"),
            exact_sum("units").alias("units"),
            exact_sum("mv_local").alias("mv"),
        )
    )


def build_break_history(
    recon: DataFrame, lots: DataFrame, days: Sequence[date], cash_id: str
) -> DataFrame:
    """Return the custodian's daily totals over ``days`` for each holding and metric with a break.

    Holdings whose totals are all 0 are excluded, since the custodian never held them.
    """
    lot_columns = {"units": "units", "mv": "mv_local"}
    broken_holdings = materialize(
        drop_null_holding_keys(recon.where(is_break()))
        .groupBy(
            F.col("account_id").alias("account_code"),
            F.col("security_id").alias("book_id"),
        )
        .agg(
            *[
                F.bool_or(~F.col(f"{metric}_reconciled")).alias(f"{metric}_broken")
                for metric in lot_columns
            ]
        )
        .withColumn("security_id", to_custodian_id(F.col("book_id"), cash_id))
    )

    def collect_nonzero_totals(metric: str) -> Column:
        daily_total = F.struct("snapshot_date", F.col(metric).alias("total"))
        return F.collect_list(
            F.when(F.col(f"{metric}_broken") & (F.col(metric) != 0), daily_total)
        ).alias(metric)

    missing_days = F.array_except(
        F.lit(list(days)).cast("array<date>"), "held.snapshot_date"
    )
    zero_totals = F.transform(
        missing_days,
        lambda day: F.struct(day.alias("snapshot_date"), F.lit(0.0).alias("total")),
    )
    return (
        lookup(lots, broken_holdings, ["account_code", "security_id"], "inner")
        .groupBy(*broken_holdings.columns, "snapshot_date")
        .agg(
            *[exact_sum(column).alias(metric) for metric, column in lot_columns.items()]
        )
        .groupBy(
            F.col("account_code").alias("account_id"),
            F.col("book_id").alias("security_id"),
        )
        .agg(*map(collect_nonzero_totals, lot_columns))
        .unpivot(HOLDING_KEY, list(lot_columns), "metric", "held")
        .where(F.size("held") > 0)
        .select("metric", *HOLDING_KEY, F.inline(F.concat("held", zero_totals)))
    )


def pivot_break_history(
    history: DataFrame, metric: str, days: Sequence[date]
) -> DataFrame:
    """Pivot one metric from ``build_break_history`` to one row per holding and one YYYYMMDD column per day."""
    return (
        history.where(F.col("metric") == metric)
        .withColumn("day", compact_date("snapshot_date"))
        .groupBy(*HOLDING_KEY)
        .pivot("day", [f"{day:%Y%m%d}" for day in days])
        .agg(F.max("total"))
    )
