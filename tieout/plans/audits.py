"""Audits of the transactions that were, or should have been, loaded from the custodian into the book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import load_audit
from tieout.operators.transactions import (
    get_current_transactions,
    find_unit_roll_forward_breaks,
)
from tieout.settings import DEFAULT_RULES, ReconRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import (
    BOOK_TRANSACTIONS,
    CUSTODIAN_LOTS,
    CUSTODIAN_TRANSACTIONS,
)
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize

LOAD_AUDIT_REPORT = ReportSpec(
    "load_audit",
    ["transaction_id"],
    {**BOOK_TRANSACTIONS.titles, "transaction_guid": "TransactionGUID"},
    skip_empty=True,
)


def read_orphan_loads(feeds: FeedReader, day: date | None) -> DataFrame:
    """Return loaded transactions with no custodian source record for ``day``, or for all days if it is None."""
    book_txns, custodian_txns = feeds.read_all(
        BOOK_TRANSACTIONS, CUSTODIAN_TRANSACTIONS, days=[day] if day else None
    )
    return load_audit.find_orphan_loads(book_txns, custodian_txns)


def audit_loaded_transactions(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find loaded transactions that have no source record in the same day's custodian file.

    Covers all days unless ``day`` is given. Writes a ``load_audit`` report for each day with findings.
    """
    orphans = materialize(read_orphan_loads(FeedReader.of(spark, data), day))
    output = ReportFolder(spark, output_dir)
    if day:
        output.write(LOAD_AUDIT_REPORT, orphans, day)
    else:
        output.write_by_day(LOAD_AUDIT_REPORT, orphans, "load_date")
    return orphans


def match_orphan_transactions(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Suggest the most likely custodian source record for each orphan transaction found by the load audit."""
    feeds = FeedReader.of(spark, data)
    candidates = get_current_transactions(feeds.read(CUSTODIAN_TRANSACTIONS))
    return load_audit.match_orphans(
        read_orphan_loads(feeds, day), candidates, rules.cash_id
    )


def unloaded_custodian_transactions(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Find custodian transactions that were never loaded into the book, and how long they have been pending."""
    feeds = FeedReader.of(spark, data)
    last_delivery_date = max(feeds.days(CUSTODIAN_TRANSACTIONS), default=date.today())
    custodian_txns = feeds.read(CUSTODIAN_TRANSACTIONS)
    book_txns = feeds.read(BOOK_TRANSACTIONS)
    return load_audit.find_unloaded_transactions(
        custodian_txns, book_txns, last_delivery_date
    )


def duplicate_loads(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Find transactions that were loaded into the book more than once, and identify the row to keep."""
    return load_audit.find_duplicate_loads(
        FeedReader.of(spark, data).read(BOOK_TRANSACTIONS)
    )


def position_roll_forward(
    spark: SparkSession, data: FeedSource, *, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Find holdings whose change in units between two custodian files is not explained by transactions."""
    feeds = FeedReader.of(spark, data)
    transactions = get_current_transactions(feeds.read(CUSTODIAN_TRANSACTIONS))
    return find_unit_roll_forward_breaks(
        feeds.read(CUSTODIAN_LOTS),
        transactions,
        feeds.days(CUSTODIAN_LOTS),
        rules.units_tolerance,
    )
