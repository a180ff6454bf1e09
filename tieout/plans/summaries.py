"""Management summaries of daily break counts by account, client and household."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.concurrency import run_concurrently
from tieout.operators import external_recon, hierarchy, summaries
from tieout.operators.external_recon import EXCLUDED_FILE_TAGS
from tieout.operators.summaries import LEVEL_KEYS, SUMMARY_METRICS
from tieout.plans.daily import reconcile_day, resolve_run_day
from tieout.settings import DEFAULT_RULES, WHAT_IF_TOLERANCE, ReconRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import (
    CUSTODIAN_ACCOUNTS,
    CUSTODIAN_CLIENTS,
    CUSTODIAN_SECURITIES,
    EXTERNAL_RECON,
)
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize


def _build_count_headers(metrics: Sequence[str]) -> dict[str, str]:
    return {f"{metric}_breaks": f"{metric.capitalize()} Breaks" for metric in metrics}


_SUMMARY_HEADERS = {
    "account_id": "Account ID",
    "account_name": "Account Name",
    "custodian": "Custodian",
    "client_id": "Client ID",
    "household_id": "Household ID",
    "category": "Security Type",
    "positions": "Positions",
    **_build_count_headers([*SUMMARY_METRICS, "any"]),
}

BY_CATEGORY_REPORT = ReportSpec(
    "by_category", ["account_id", "category"], _SUMMARY_HEADERS
)
LEVEL_REPORTS = {
    level: ReportSpec(f"by_{level.removesuffix('s')}", keys, _SUMMARY_HEADERS)
    for level, keys in LEVEL_KEYS.items()
}
WHAT_IF_REPORT = ReportSpec("what_if", ["household_id"], _SUMMARY_HEADERS)


def read_master_tables(
    feeds: FeedReader, day: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the latest account and client masters independently, since their delivery dates can differ."""
    read_tasks = [
        partial(feeds.latest, feed, day)
        for feed in (CUSTODIAN_ACCOUNTS, CUSTODIAN_CLIENTS)
    ]
    accounts_df, clients_df = run_concurrently(feeds.spark, read_tasks)
    return accounts_df, clients_df


def build_hierarchy(
    spark: SparkSession, data: FeedSource, *, day: date | None = None
) -> DataFrame:
    """Map accounts to their clients and households using the latest master files."""
    return hierarchy.build_hierarchy(
        *read_master_tables(FeedReader.of(spark, data), day)
    )


def hierarchy_changes(spark: SparkSession, data: FeedSource) -> DataFrame:
    """List accounts and clients reassigned between master snapshots, to explain jumps in the totals."""
    return hierarchy.detect_hierarchy_changes(
        *FeedReader.of(spark, data).read_all(CUSTODIAN_ACCOUNTS, CUSTODIAN_CLIENTS)
    )


def summarize_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    metrics: Sequence[str] = SUMMARY_METRICS,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count positions and breaks per account and security category, and write the ``by_category`` report."""
    feeds = FeedReader.of(spark, data)
    hierarchy_df = hierarchy.build_hierarchy(*read_master_tables(feeds, day))
    summary_df = summaries.summarize_by_category(
        reconcile_day(feeds, day, rules), hierarchy_df, metrics
    )
    return ReportFolder(spark, output_dir).publish(
        BY_CATEGORY_REPORT, summary_df, resolve_run_day(feeds, day)
    )


def break_rollups(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    metrics: Sequence[str] = SUMMARY_METRICS,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll up break counts into the ``by_account``, ``by_client`` and ``by_household`` reports."""
    feeds = FeedReader.of(spark, data)
    hierarchy_df = hierarchy.build_weighted_hierarchy(*read_master_tables(feeds, day))
    rollups_df = materialize(
        summaries.roll_up_breaks(
            reconcile_day(feeds, day, rules), hierarchy_df, metrics
        )
    )
    outputs = [
        (report, summaries.select_rollup_level(rollups_df, level))
        for level, report in LEVEL_REPORTS.items()
    ]
    ReportFolder(spark, output_dir).write_all(outputs, resolve_run_day(feeds, day))
    return rollups_df


def summarize_what_if(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    what_if_tolerance: float = WHAT_IF_TOLERANCE,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the household summary with a different market value tolerance and write the ``what_if`` report."""
    feeds = FeedReader.of(spark, data)
    hierarchy_df = hierarchy.build_weighted_hierarchy(*read_master_tables(feeds, day))
    summary_df = summaries.what_if(
        reconcile_day(feeds, day, rules), hierarchy_df, what_if_tolerance
    )
    return ReportFolder(spark, output_dir).publish(
        WHAT_IF_REPORT, summary_df, resolve_run_day(feeds, day)
    )


def summarize_external_recon(
    spark: SparkSession,
    data: FeedSource,
    *,
    metrics: Sequence[str] = SUMMARY_METRICS,
    exclude: Sequence[str] = EXCLUDED_FILE_TAGS,
    what_if_tolerance: float = WHAT_IF_TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all five summary reports from the ``external_recon`` feed and return the rollups.

    Intended for firms whose book system runs its own reconciliation. Uses the first file whose path contains
    none of the ``exclude`` substrings; ``metrics`` may name any of that file's flags. Categories come from the
    latest security master.
    """
    feeds = FeedReader.of(spark, data)
    accounts_df, clients_df = read_master_tables(feeds)
    hierarchy_df = hierarchy.build_weighted_hierarchy(accounts_df, clients_df)
    external_df = external_recon.normalize_external_results(
        feeds.read(EXTERNAL_RECON), exclude
    )
    recon_df = materialize(
        external_recon.with_category(external_df, feeds.latest(CUSTODIAN_SECURITIES))
    )
    rollups_df = materialize(summaries.roll_up_breaks(recon_df, hierarchy_df, metrics))
    outputs = [
        (
            BY_CATEGORY_REPORT,
            summaries.summarize_by_category(
                recon_df, hierarchy.build_hierarchy(accounts_df, clients_df), metrics
            ),
        ),
        *[
            (report, summaries.select_rollup_level(rollups_df, level))
            for level, report in LEVEL_REPORTS.items()
        ],
        (
            WHAT_IF_REPORT,
            summaries.what_if(recon_df, hierarchy_df, what_if_tolerance, metrics),
        ),
    ]
    headers = _SUMMARY_HEADERS | _build_count_headers(metrics)
    ReportFolder(spark, output_dir).write_all(
        (replace(report, titles=headers), df) for report, df in outputs
    )
    return rollups_df


def disputed_verdicts(
    spark: SparkSession,
    data: FeedSource,
    *,
    day: date | None = None,
    exclude: Sequence[str] = EXCLUDED_FILE_TAGS,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """List holdings whose break status differs between the daily reconciliation and the external one."""
    feeds = FeedReader.of(spark, data)
    external_df = external_recon.normalize_external_results(
        feeds.read(EXTERNAL_RECON), exclude
    )
    return external_recon.find_recon_disagreements(
        reconcile_day(feeds, day, rules), external_df
    )
