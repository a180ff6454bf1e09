"""Jobs that compare NAV histories between environments or software versions.

When ``level`` is given, a job reads only that level's rows and overwrites only that level's reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.operators import nav_comparison
from tieout.operators.nav_comparison import filter_by_environment, filter_by_level
from tieout.settings import BASE_ENVIRONMENT, TARGET_ENVIRONMENT
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.nav_files import NavFolder
from tieout.sources.schemas import (
    LEVEL_ID_HEADERS,
    ENTITY_LEVELS,
    NAV_HISTORY,
    NAV_MEASURE_HEADERS,
)
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize
from tieout.storage.tables import save_table

_ENTITY_DATE_ORDER = ("entity_key", "nav_date")


def _build_level_report(
    name: str, level: str, headers: Mapping[str, str], sort_columns: Sequence[str]
) -> ReportSpec:
    key_headers = {
        "entity_key": LEVEL_ID_HEADERS.get(level, "Entity ID"),
        "nav_date": "Date",
    }
    return ReportSpec.named_after(
        name, level, order=sort_columns, titles={**headers, **key_headers}
    )


def write_per_level(
    output: ReportFolder,
    name: str,
    df: DataFrame,
    headers: Mapping[str, str],
    sort_columns: Sequence[str] = _ENTITY_DATE_ORDER,
    levels: Sequence[str] | None = None,
) -> None:
    """Write one ``<name>_<level>`` report per level; a level with no rows gets a header-only report.

    ``levels`` defaults to the standard entity levels plus any others present in ``df``.
    """
    levels = levels or {
        *ENTITY_LEVELS,
        *[level for (level,) in df.select("entity_level").distinct().collect()],
    }
    output.write_all(
        (
            _build_level_report(name, level, headers, sort_columns),
            filter_by_level(df, level).drop("entity_level"),
        )
        for level in levels
    )


def _read_files_and_rows(feeds: FeedReader) -> tuple[DataFrame, DataFrame]:
    """Return the entity file listing and the files' NAV rows, with unparseable values set to null."""
    if location := feeds.csv.get(NAV_HISTORY.name):
        folder = NavFolder.at(feeds.spark, location)
        return folder.files(), folder.rows(strict=False)
    nav = feeds.read(NAV_HISTORY)
    return nav_comparison.list_files(nav), nav


def _save_skipped_files(
    files: DataFrame, base: str, target: str, level: str | None, output: ReportFolder
) -> DataFrame:
    table_name = ReportSpec.named_after(
        "skipped_nav_files", *filter(None, [level]), order=(), titles={}
    ).name
    return save_table(
        nav_comparison.skipped_files(filter_by_level(files, level), base, target),
        output.path(table_name),
    )


def _build_environment_comparison(
    feeds: FeedReader, base: str, target: str, level: str | None, output: ReportFolder
) -> DataFrame:
    files, nav = _read_files_and_rows(feeds)
    skipped_files = _save_skipped_files(files, base, target, level, output)
    return nav_comparison.compare_environments(
        filter_by_level(nav, level), skipped_files, base, target
    )


def _build_environment_headers(base: str, target: str) -> dict[str, str]:
    return {
        f"{measure}_{suffix}": f"{index} - {header}_{label}"
        for index, (measure, header) in enumerate(NAV_MEASURE_HEADERS.items(), 1)
        for suffix, label in {
            "base": base,
            "target": target,
            "diff": "recon",
            "breaks": "recon",
        }.items()
    }


def skipped_nav_files(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the entity files excluded from the environment comparison, with the reason for each."""
    files, _ = _read_files_and_rows(FeedReader.of(spark, data))
    return _save_skipped_files(
        files, base, target, level, ReportFolder(spark, output_dir)
    )


def compare_environments(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the absolute difference in each NAV measure between two environments, per entity and date.

    Files that are malformed or exist in only one environment are recorded and skipped. Writes ``full_recon_<level>``.
    """
    output = ReportFolder(spark, output_dir)
    comparison = materialize(
        _build_environment_comparison(
            FeedReader.of(spark, data), base, target, level, output
        )
    )
    write_per_level(
        output,
        "full_recon",
        comparison,
        _build_environment_headers(base, target),
        levels=level and [level],
    )
    return comparison


def environment_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    limit: float = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Find entity dates on which two environments differ by more than ``limit``, and write ``filtered_recon_<level>``."""
    output = ReportFolder(spark, output_dir)
    comparison = _build_environment_comparison(
        FeedReader.of(spark, data), base, target, level, output
    )
    breaks = materialize(nav_comparison.environment_breaks(comparison, limit))
    write_per_level(
        output,
        "filtered_recon",
        breaks,
        _build_environment_headers(base, target),
        levels=level and [level],
    )
    return breaks


def environment_break_counts(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    limit: float = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the dates on which two environments differ, per entity and measure, and write ``break_count_<level>``."""
    output = ReportFolder(spark, output_dir)
    comparison = _build_environment_comparison(
        FeedReader.of(spark, data), base, target, level, output
    )
    counts = materialize(nav_comparison.count_environment_breaks(comparison, limit))
    write_per_level(
        output,
        "break_count",
        counts,
        _build_environment_headers(base, target),
        ["entity_key"],
        level and [level],
    )
    return counts


def _build_version_comparison(
    nav: DataFrame, base: str, target: str, level: str | None = None
) -> DataFrame:
    base_nav = nav_comparison.drop_unused_measures(filter_by_environment(nav, base))
    return nav_comparison.compare_versions(
        base_nav, filter_by_environment(nav, target), level
    )


def _build_version_headers(
    comparison: DataFrame, base_label: str, target_label: str
) -> dict[str, str]:
    labels = {
        "base": base_label,
        "target": target_label,
        "diff": "Diff",
        "reconciled": "Reconciled",
    }
    return {
        f"{measure}_{suffix}": f"{NAV_MEASURE_HEADERS.get(measure, measure)} - {label}"
        for measure in nav_comparison.get_compared_measures(comparison)
        for suffix, label in labels.items()
    }


def _publish_version_comparison(
    output: ReportFolder,
    name: str,
    df: DataFrame,
    labels: tuple[str, str],
    level: str | None,
) -> DataFrame:
    result = materialize(df)
    write_per_level(
        output,
        "_".join([name, *labels]),
        result,
        _build_version_headers(df, *labels),
        levels=level and [level],
    )
    return result


def compare_versions(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    base_version: str | None = None,
    target_version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute signed differences and reconciled flags for every NAV measure between two software versions.

    The version labels default to the environment names and appear in the report names and headers.
    """
    comparison = _build_version_comparison(
        FeedReader.of(spark, data).read(NAV_HISTORY), base, target, level
    )
    labels = base_version or base, target_version or target
    return _publish_version_comparison(
        ReportFolder(spark, output_dir), "reconciliation", comparison, labels, level
    )


def version_breaks(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    base_version: str | None = None,
    target_version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find entity dates on which two software versions differ in any measure."""
    comparison = _build_version_comparison(
        FeedReader.of(spark, data).read(NAV_HISTORY), base, target, level
    )
    breaks = nav_comparison.version_breaks(comparison)
    labels = (base_version or base, target_version or target)
    return _publish_version_comparison(
        ReportFolder(spark, output_dir),
        "filtered_reconciliation",
        breaks,
        labels,
        level,
    )


def version_drift_by_measure(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
) -> DataFrame:
    """Summarize the drift between two versions by measure and month, with its size and the most affected entity."""
    return nav_comparison.summarize_drift_by_measure(
        _build_version_comparison(
            FeedReader.of(spark, data).read(NAV_HISTORY), base, target
        )
    )


def nav_comparison_run(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    level: str | None = None,
    base_version: str | None = None,
    target_version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all six comparison reports for a level, reusing one environment join and one version join.

    If ``level`` is omitted, runs for each of the three standard levels. Returns the row count and entity count
    of each report, read back from the written files.
    """
    output = ReportFolder(spark, output_dir)
    labels = (base_version or base, target_version or target)
    files, nav = _read_files_and_rows(FeedReader.of(spark, data))

    def run_level(level: str) -> list[DataFrame]:
        version_comparison = materialize(
            _build_version_comparison(nav, base, target, level)
        )
        skipped_files = materialize(
            nav_comparison.skipped_files(filter_by_level(files, level), base, target)
        )
        env_comparison = materialize(
            nav_comparison.compare_environments(
                filter_by_level(nav, level), skipped_files, base, target
            )
        )

        def write_and_count(
            report_type: str,
            name: str,
            df: DataFrame,
            sort_columns: Sequence[str] = _ENTITY_DATE_ORDER,
        ) -> DataFrame:
            is_version_report = report_type.startswith("version")
            headers = (
                _build_version_headers(version_comparison, *labels)
                if is_version_report
                else _build_environment_headers(base, target)
            )
            report = _build_level_report(
                "_".join([name, *labels]) if is_version_report else name,
                level,
                headers,
                sort_columns,
            )
            output.write(report, df.drop("entity_level"))
            entity_count = (
                F.count_distinct("first_field")
                if "entity_key" in sort_columns
                else F.lit(None).cast("bigint")
            )
            counts = output.first_fields(report).agg(
                F.count("*").alias("row_count"), entity_count.alias("entities")
            )
            return counts.select(
                F.lit(level).alias("entity_level"),
                F.lit(report_type).alias("report"),
                "*",
            )

        reports = [
            ("environment_full", "full_recon", env_comparison),
            (
                "environment_breaks",
                "filtered_recon",
                nav_comparison.environment_breaks(env_comparison),
            ),
            (
                "environment_counts",
                "break_count",
                nav_comparison.count_environment_breaks(env_comparison),
                ["entity_key"],
            ),
            ("skipped_files", "skipped_files", skipped_files, ["file_name"]),
            ("version_full", "reconciliation", version_comparison),
            (
                "version_breaks",
                "filtered_reconciliation",
                nav_comparison.version_breaks(version_comparison),
            ),
        ]
        return run_concurrently(
            spark, [partial(write_and_count, *report) for report in reports]
        )

    results = run_concurrently(
        spark,
        [
            partial(run_level, entity_level)
            for entity_level in ([level] if level else ENTITY_LEVELS)
        ],
    )
    return reduce(
        DataFrame.union, [counts for level_counts in results for counts in level_counts]
    )
