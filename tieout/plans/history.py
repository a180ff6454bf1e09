"""Jobs that build the reconciliation history and analyze break trends across all stored days.

Given a profile with an output directory, these jobs share the history table stored there, so each day is
reconciled only once. Given only a feed directory, they reconcile all days on the fly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.errors import FeedError
from tieout.operators import break_models, break_statistics, break_trends
from tieout.operators.hierarchy import get_account_custodians
from tieout.operators.positions import RECON_SCHEMA
from tieout.plans.daily import reconcile_days
from tieout.settings import DEFAULT_RULES, Profile, ReconRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import CUSTODIAN_ACCOUNTS, CUSTODIAN_LOTS
from tieout.storage.reports import ReportFolder
from tieout.storage.tables import PartitionedTable, RevisionStore


def _reconcile_all_days(
    spark: SparkSession, data: FeedSource, rules: ReconRules
) -> tuple[DataFrame, list[date]]:
    feeds = FeedReader.of(spark, data)
    days = feeds.days(CUSTODIAN_LOTS)
    if isinstance(data, Profile) and data.output_dir and rules == data.rules:
        return (
            reconcile_backfill(spark, feeds, rules=rules, output_dir=data.output_dir),
            days,
        )
    return reconcile_days(feeds, days, rules), days


def reconcile_backfill(
    spark: SparkSession,
    data: FeedSource,
    *,
    redo: Sequence[date] = (),
    days_per_commit: int = 10,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the ``recon_history`` table, partitioned by day, with the reconciliation of every stored day.

    Existing partitions are skipped, except those in ``redo`` and those reconciled under different rules,
    which are overwritten. An interrupted run loses at most ``days_per_commit`` days of work.
    """
    feeds = FeedReader.of(spark, data)
    path = ReportFolder(spark, output_dir).path("recon_history")
    table = PartitionedTable(
        spark, path, f"snapshot_date date, {RECON_SCHEMA}", "snapshot_date"
    )
    completed_days = {
        day for day, fingerprint in table.notes.items() if fingerprint == rules.stamp
    }
    if (
        unrecoverable_days := set(table.notes)
        - completed_days
        - set(map(str, feeds.days(CUSTODIAN_LOTS)))
    ):
        raise FeedError(
            f"The days {', '.join(sorted(unrecoverable_days))} were judged under other rules, and their lots are gone."
        )
    pending_days = [
        day
        for day in feeds.days(CUSTODIAN_LOTS)
        if str(day) not in completed_days or day in redo
    ]
    for start in range(0, len(pending_days), days_per_commit):
        batch_days = pending_days[start : start + days_per_commit]
        table.replace(
            reconcile_days(feeds, batch_days, rules),
            batch_days,
            notes={str(day): rules.stamp for day in batch_days},
        )
    return table.read()


def break_episodes(
    spark: SparkSession, data: FeedSource, *, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Find break episodes: runs of consecutive days on which a holding was out of tolerance."""
    return break_trends.find_break_episodes(*_reconcile_all_days(spark, data, rules))


def break_aging(
    spark: SparkSession,
    data: FeedSource,
    *,
    band_starts: Sequence[int] = break_trends.AGING_BUCKETS,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Count each custodian's open breaks by aging bucket (days open), to show which need escalation."""
    custodians = get_account_custodians(
        FeedReader.of(spark, data).latest(CUSTODIAN_ACCOUNTS)
    )
    return break_trends.compute_break_aging(
        break_episodes(spark, data, rules=rules), custodians, band_starts
    )


def break_trend(
    spark: SparkSession, data: FeedSource, *, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Count open, new, continuing and fixed breaks per day."""
    return break_trends.compute_break_trend(*_reconcile_all_days(spark, data, rules))


def systemic_security_breaks(
    spark: SparkSession, data: FeedSource, *, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Find securities that break in nearly all accounts, which points to a price or corporate action error."""
    history, _ = _reconcile_all_days(spark, data, rules)
    return break_trends.find_systemic_breaks(history)


def tolerance_sweep(
    spark: SparkSession,
    data: FeedSource,
    *,
    tolerances: Sequence[int] = break_trends.MV_TOLERANCES,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the market value breaks that each candidate tolerance would produce, per day and category."""
    history, _ = _reconcile_all_days(spark, data, rules)
    return break_trends.tolerance_sweep(history, tolerances)


def pivot_break_counts(
    spark: SparkSession, data: FeedSource, *, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot each account's daily break counts to one column per security category."""
    history, _ = _reconcile_all_days(spark, data, rules)
    return break_trends.pivot_breaks_by_category(history)


def approx_break_size_quantiles(
    spark: SparkSession, data: FeedSource, *, rules: ReconRules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate quantiles of market value break size per day and category, to help tune tolerances."""
    history, _ = _reconcile_all_days(spark, data, rules)
    return break_statistics.compute_break_size_quantiles(history)


def approx_frequent_break_securities(
    spark: SparkSession,
    data: FeedSource,
    *,
    share: float = 0.001,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the securities that account for at least ``share`` of all breaks, with approximate counts."""
    history, _ = _reconcile_all_days(spark, data, rules)
    return break_statistics.find_frequent_securities(history, share)


def _get_model_revisions(spark: SparkSession, output_dir: str | None) -> RevisionStore:
    return RevisionStore(spark, ReportFolder(spark, output_dir).path("clearance_model"))


def _train_and_save(
    examples: DataFrame, model_store: RevisionStore
) -> LogisticRegressionModel:
    model = break_models.train_clearance_model(examples)
    with model_store.new() as path:
        model.save(path)
    return model


def predict_break_clearance(
    spark: SparkSession,
    data: FeedSource,
    *,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model to predict which breaks clear on their own overnight, and test it on the latest labeled day.

    Holds out the second-to-last day, trains on the days before it, and saves the model as ``clearance_model``.
    Returns the holdout day's breaks with the predicted probability and the actual outcome.
    """
    history, days = _reconcile_all_days(spark, data, rules)
    examples = break_models.build_clearance_examples(history, days)
    test_day = max(days[:-1], default=None)
    model = _train_and_save(
        examples.where(F.col("snapshot_date") < test_day),
        _get_model_revisions(spark, output_dir),
    )
    return break_models.predict_clear_probability(
        examples.where(F.col("snapshot_date") == test_day), model
    )


def score_open_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    rules: ReconRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each open break's probability of clearing overnight, so staff can prioritize those unlikely to clear.

    Uses the latest saved ``clearance_model``. If none exists, trains one on all earlier days and saves it.
    """
    history, days = _reconcile_all_days(spark, data, rules)
    examples = break_models.build_clearance_examples(history, days)
    model_store = _get_model_revisions(spark, output_dir)
    revisions = model_store.finished()
    model = (
        LogisticRegressionModel.load(revisions[-1].path)
        if revisions
        else _train_and_save(examples, model_store)
    )
    return break_models.predict_clear_probability(
        examples.where("cleared is null"), model
    ).drop("cleared")


def cluster_break_profiles(
    spark: SparkSession,
    data: FeedSource,
    *,
    clusters: int = 5,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster accounts by their units, market value and price break rates, to find shared problems."""
    history, _ = _reconcile_all_days(spark, data, rules)
    return break_models.cluster_accounts(history, clusters)
