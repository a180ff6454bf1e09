"""Nightly pipeline for a single profile: reconciliation, break delta, load audit and summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.operators import hierarchy, positions, summaries
from tieout.plans import daily
from tieout.plans.audits import LOAD_AUDIT_REPORT, read_orphan_loads
from tieout.plans.daily import BREAKS_ONLY_REPORT, FULL_RECON_REPORT, MOVEMENT_REPORTS
from tieout.plans.summaries import (
    BY_CATEGORY_REPORT,
    LEVEL_REPORTS,
    WHAT_IF_REPORT,
    read_master_tables,
)
from tieout.settings import Profile
from tieout.sources.feeds import FeedReader
from tieout.sources.schemas import BOOK_POSITIONS, BOOK_TRANSACTIONS, CUSTODIAN_FEEDS
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize
from tieout.storage.tables import SnapshotTable

RECON_REPORTS = (FULL_RECON_REPORT, BREAKS_ONLY_REPORT)
NIGHTLY_REPORTS = (
    *RECON_REPORTS,
    *MOVEMENT_REPORTS.values(),
    LOAD_AUDIT_REPORT,
    BY_CATEGORY_REPORT,
    *LEVEL_REPORTS.values(),
    WHAT_IF_REPORT,
)


class NightlyRun:
    """A resumable run of one day's reports. All state from earlier runs is read from the output directory.

    The reconciliation is persisted as a table before any report is derived from it. This keeps reports
    written after a restart consistent with earlier ones, even if a feed was corrected in between.
    """

    def __init__(self, spark: SparkSession, profile: Profile, day: date | None = None):
        self.spark = spark
        self.profile = profile
        self.feeds = FeedReader.of(spark, profile)
        self.output = ReportFolder(spark, profile.output_dir)
        self.requested_day = day
        self.day = daily.resolve_run_day(self.feeds, day)
        self._saved_recon = SnapshotTable(
            spark,
            self.output.path(f"{self.day}/reconciliation"),
            positions.RECON_SCHEMA,
        )

    def run(
        self, reports: Sequence[ReportSpec] = NIGHTLY_REPORTS, redo: bool = False
    ) -> None:
        """Validate that all feeds have their required columns, then write any pending reports.

        Setting ``redo`` or changing the rules recomputes from the feeds and rewrites completed reports.
        """
        self.feeds.check(
            [*CUSTODIAN_FEEDS, BOOK_POSITIONS, BOOK_TRANSACTIONS], self.day
        )
        rules_hash = self.profile.rules.stamp
        pending = [
            report
            for report in reports
            if redo or not self.output.is_current(report.stamped(rules_hash), self.day)
        ]
        if redo or self._saved_recon.notes.get("rules") != rules_hash:
            self._saved_recon.write(
                daily.reconcile_day(self.feeds, self.day, self.profile.rules),
                {"rules": rules_hash},
            )

        def write_pending(
            group: Sequence[ReportSpec], compute: Callable[[], Sequence[DataFrame]]
        ) -> None:
            if any(report in pending for report in group):
                outputs = [
                    (report.stamped(rules_hash), df)
                    for report, df in zip(group, compute())
                    if report in pending
                ]
                self.output.write_all(outputs, self.day)

        write_pending(
            RECON_REPORTS, lambda: [self._recon, positions.position_breaks(self._recon)]
        )
        independent_tasks = [
            (list(MOVEMENT_REPORTS.values()), self._movements),
            ([LOAD_AUDIT_REPORT], self._audit),
            ([BY_CATEGORY_REPORT], self._categories),
            (list(LEVEL_REPORTS.values()), self._levels),
            ([WHAT_IF_REPORT], self._what_if),
        ]
        run_concurrently(
            self.spark,
            [
                partial(write_pending, group, compute)
                for group, compute in independent_tasks
            ],
        )

    def manifest(self) -> DataFrame:
        """Return the number of data rows written for each nightly report."""
        count_dfs = [
            self.output.row_count(report, self.day).select(
                F.lit(report.name).alias("report"),
                F.lit(self.day).alias("run_date"),
                "row_count",
            )
            for report in NIGHTLY_REPORTS
        ]
        return reduce(DataFrame.union, count_dfs)

    @property
    def _recon(self) -> DataFrame:
        return self._saved_recon.read()

    @cached_property
    def _masters(self) -> tuple[DataFrame, DataFrame]:
        return read_master_tables(self.feeds, self.requested_day)

    def _movements(self) -> list[DataFrame]:
        delta_df = materialize(
            daily.compute_saved_break_delta(
                self.feeds, self.output, self.day, self.profile.rules
            )
        )
        return [
            daily.filter_by_movement(delta_df, movement)
            for movement in MOVEMENT_REPORTS
        ]

    def _audit(self) -> list[DataFrame]:
        return [materialize(read_orphan_loads(self.feeds, self.day))]

    def _categories(self) -> list[DataFrame]:
        return [
            summaries.summarize_by_category(
                self._recon, hierarchy.build_hierarchy(*self._masters)
            )
        ]

    def _levels(self) -> list[DataFrame]:
        rollups_df = materialize(
            summaries.roll_up_breaks(
                self._recon, hierarchy.build_weighted_hierarchy(*self._masters)
            )
        )
        return [
            summaries.select_rollup_level(rollups_df, level) for level in LEVEL_REPORTS
        ]

    def _what_if(self) -> list[DataFrame]:
        hierarchy_df = hierarchy.build_weighted_hierarchy(*self._masters)
        return [
            summaries.what_if(self._recon, hierarchy_df, self.profile.what_if_tolerance)
        ]


def overnight_run(
    spark: SparkSession,
    data: str | Profile,
    *,
    day: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Write all nightly reports under the run date and return a manifest of their row counts.

    Staff are waiting on the reconciliation and breaks reports, so the first pass writes only those two.
    The second pass is a regular restart that skips completed reports and writes the rest. Use ``redo``
    to regenerate all reports after a feed correction.
    """
    profile = data if isinstance(data, Profile) else Profile(data)
    profile = replace(profile, output_dir=ReportFolder(spark, profile.output_dir).root)
    if not redo:
        NightlyRun(spark, profile, day).run(RECON_REPORTS)
    full_run = NightlyRun(spark, profile, day)
    full_run.run(redo=redo)
    return full_run.manifest()
