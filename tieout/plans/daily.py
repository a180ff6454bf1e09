"""Daily reconciliation jobs: the full comparison, breaks, day-over-day changes and history drill-downs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.concurrency import run_concurrently
from tieout.errors import FeedError
from tieout.operators import positions
from tieout.operators.positions import HOLDING_KEY
from tieout.settings import DEFAULT_RULES, HISTORY_START_DATE, ReconRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import (
    BOOK_POSITIONS,
    CUSTODIAN_LOTS,
    CUSTODIAN_SECURITIES,
    CUSTODIAN_TRANSACTIONS,
)
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize
from tieout.storage.tables import create_empty_dataframe

RECON_HEADERS = {
    "position_date": "Date",
    "account_id": "Account ID",
    "security_id": "Security ID",
    "security_name": "Security Name",
    "symbol": "Symbol",
    "security_type": "Security Type",
    "category": "Category",
    **{
        f"{metric}_{suffix.lower()}": f"{header} - {suffix}"
        for metric, header in {
            "units": "Units",
            "mv": "Market Value",
            "price": "Price",
        }.items()
        for suffix in ("Book", "Custodian", "Diff", "Reconciled")
    },
}
_BREAK_ORDER = ["account_id", "category", "units_diff", "security_name", "security_id"]

FULL_RECON_REPORT = ReportSpec("full_recon", HOLDING_KEY, RECON_HEADERS)
BREAKS_ONLY_REPORT = ReportSpec("breaks_only", _BREAK_ORDER, RECON_HEADERS)
MOVEMENT_REPORTS = {
    movement: ReportSpec(f"{movement}_breaks", _BREAK_ORDER, RECON_HEADERS)
    for movement in ("new", "fixed")
}


def resolve_run_day(feeds: FeedReader, day: date | None) -> date:
    """Return ``day`` if given, otherwise the latest custodian delivery date, falling back to today.

    Raises ``FeedError`` if the custodian delivered lots for other days but not for ``day``, since every
    holding would be reported as a break.
    """
    available_days = feeds.days(CUSTODIAN_LOTS)
    if day and available_days and day not in available_days:
        raise FeedError(f"The custodian delivered no lots for {day}.")
    return day or max(available_days, default=date.today())


def _get_previous_and_current_days(feeds: FeedReader, day: date) -> list[date]:
    earlier_days = [d for d in feeds.days(CUSTODIAN_LOTS) if d < day]
    return [*earlier_days[-1:], day]


def reconcile_days(
    feeds: FeedReader, days: Sequence[date], rules: ReconRules
) -> DataFrame:
    """Reconcile positions for the given days, keeping each row's ``snapshot_date``."""
    book, lots, securities = feeds.read_all(
        BOOK_POSITIONS, CUSTODIAN_LOTS, CUSTODIAN_SECURITIES, days=days
    )
    return positions.reconcile(book, lots, securities, rules)


def reconcile_day(feeds: FeedReader, day: date | None, rules: ReconRules) -> DataFrame:
    """Reconcile positions for a single day, defaulting to the latest."""
    return reconcile_days(feeds, [resolve_run_day(feeds, day)], rules).drop(
        "snapshot_date"
    )


def _filter_by_day(df: DataFrame, day: date) -> DataFrame:
    return df.where(F.col("snapshot_date") == day).drop("snapshot_date")


def consolidate_lots(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the day's custodian lots into positions keyed by the book's IDs."""
    feeds = FeedReader.of(spark, data)
    lots = feeds.read(CUSTODIAN_LOTS, [resolve_run_day(feeds, day)])
    return positions.consolidate_lots(lots, rules.cash_id).drop("snapshot_date")


def reconcile_positions(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the book's holdings with the custodian's on units, market value and price.

    ``rules`` supplies the tolerances and the custodian's cash ID. Writes the ``full_recon`` report.
    """
    feeds = FeedReader.of(spark, data)
    day = resolve_run_day(feeds, day)
    return ReportFolder(spark, output_dir).publish(
        FULL_RECON_REPORT, reconcile_day(feeds, day, rules), day
    )


def position_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Find holdings that are out of tolerance on units or market value, and write the ``breaks_only`` report."""
    feeds = FeedReader.of(spark, data)
    day = resolve_run_day(feeds, day)
    breaks = positions.position_breaks(reconcile_day(feeds, day, rules))
    return ReportFolder(spark, output_dir).publish(
        BREAKS_ONLY_REPORT.stamped(rules.stamp), breaks, day
    )


def compute_saved_break_delta(
    feeds: FeedReader, output: ReportFolder, day: date, rules: ReconRules
) -> DataFrame:
    """Compute the delta between the two latest saved break reports up to ``day``, writing them first if missing.

    The report for ``day`` is regenerated if the rules have changed. The previous report is never overwritten,
    so the baseline matches what users last saw.
    """
    report = BREAKS_ONLY_REPORT.stamped(rules.stamp)
    required_reports = dict.fromkeys(
        _get_previous_and_current_days(feeds, day), BREAKS_ONLY_REPORT
    ) | {day: report}
    missing_days = [
        d for d, spec in required_reports.items() if not output.is_current(spec, d)
    ]
    if missing_days:
        breaks = materialize(
            positions.position_breaks(reconcile_days(feeds, missing_days, rules))
        )
        run_concurrently(
            feeds.spark,
            [
                partial(output.write, report, _filter_by_day(breaks, d), d)
                for d in missing_days
            ],
        )
    schema = StructType.fromDDL(positions.BREAKS_SCHEMA)
    saved_dfs = [
        output.read(BREAKS_ONLY_REPORT, schema, d)
        for d in output.days(BREAKS_ONLY_REPORT, until=day)[-2:]
    ]
    return positions.compute_break_delta(
        saved_dfs[-1],
        (
            saved_dfs[0]
            if len(saved_dfs) == 2
            else create_empty_dataframe(feeds.spark, schema)
        ),
    )


def filter_by_movement(delta: DataFrame, movement: str) -> DataFrame:
    """Filter a break delta to the given movement, either "new" or "fixed"."""
    return delta.where(F.col("movement") == movement).drop("movement")


def break_delta(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Find breaks that are new or fixed since the previous break report.

    Compares saved reports, so "new" is relative to the last report users saw. Writes the ``new_breaks``
    and ``fixed_breaks`` reports.
    """
    feeds = FeedReader.of(spark, data)
    output = ReportFolder(spark, output_dir)
    day = resolve_run_day(feeds, day)
    delta = materialize(compute_saved_break_delta(feeds, output, day, rules))
    output.write_all(
        [
            (report, filter_by_movement(delta, movement))
            for movement, report in MOVEMENT_REPORTS.items()
        ],
        day,
    )
    return delta


def _get_newly_broken_holdings(
    feeds: FeedReader, output: ReportFolder, day: date, rules: ReconRules
) -> DataFrame:
    """Return holdings with a new break on ``day``, reusing the saved break reports if both match ``rules``."""
    days = _get_previous_and_current_days(feeds, day)
    if all(output.is_current(BREAKS_ONLY_REPORT.stamped(rules.stamp), d) for d in days):
        return filter_by_movement(
            compute_saved_break_delta(feeds, output, day, rules), "new"
        )
    return positions.find_newly_broken_holdings(reconcile_days(feeds, days, rules), day)


def new_break_transactions(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    history_since: date = HISTORY_START_DATE,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the raw custodian transactions for holdings with a new break on ``day``, to show what was booked."""
    report = ReportSpec(
        "new_break_transactions",
        ["account_code", "security_id1", "source"],
        CUSTODIAN_TRANSACTIONS.titles,
    )
    feeds = FeedReader.of(spark, data)
    output = ReportFolder(spark, output_dir)
    day = resolve_run_day(feeds, day)
    history = feeds.since(CUSTODIAN_TRANSACTIONS, history_since)
    drilldown = positions.build_break_drilldown(
        _get_newly_broken_holdings(feeds, output, day, rules),
        history,
        "security_id1",
        rules.cash_id,
    )
    return output.publish(report, drilldown, day)


def new_break_positions(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    history_since: date = HISTORY_START_DATE,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the raw custodian lots for holdings with a new break on ``day``, to show when they changed."""
    report = ReportSpec(
        "new_break_positions",
        ["account_code", "security_id", "source"],
        CUSTODIAN_LOTS.titles,
    )
    feeds = FeedReader.of(spark, data)
    output = ReportFolder(spark, output_dir)
    day = resolve_run_day(feeds, day)
    history = feeds.since(CUSTODIAN_LOTS, history_since)
    drilldown = positions.build_break_drilldown(
        _get_newly_broken_holdings(feeds, output, day, rules),
        history,
        "security_id",
        rules.cash_id,
    )
    return output.publish(report, drilldown, day)


def break_history_matrix(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    history_since: date = HISTORY_START_DATE,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute daily custodian totals for holdings with a units or market value break on ``day``.

    Returns the totals in long format, and writes ``units_history`` and ``mv_history`` pivoted to one column per day.
    """
    feeds = FeedReader.of(spark, data)
    day = resolve_run_day(feeds, day)
    days = feeds.days(CUSTODIAN_LOTS, since=history_since)
    lots = feeds.read(CUSTODIAN_LOTS, days)
    history = materialize(
        positions.build_break_history(
            reconcile_day(feeds, day, rules), lots, days, rules.cash_id
        )
    )
    pivoted_reports = [
        (
            ReportSpec(f"{metric}_history", HOLDING_KEY, RECON_HEADERS),
            positions.pivot_break_history(history, metric, days),
        )
        for metric in ("units", "mv")
    ]
    ReportFolder(spark, output_dir).write_all(pivoted_reports, day)
    return history


def custodian_daily_totals(
    spark: SparkSession, data: FeedSource, *, history_since: date = HISTORY_START_DATE
) -> DataFrame:
    """Compute daily totals per custodian holding from ``history_since`` onward; earlier days are not read."""
    return positions.compute_daily_totals(
        FeedReader.of(spark, data).since(CUSTODIAN_LOTS, history_since)
    )
