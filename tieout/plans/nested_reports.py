"""Jobs that convert the reporting service's nested JSON reports into tables and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import nested_reports
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import SERVICE_REPLIES
from tieout.storage.named_files import write_named_files
from tieout.storage.reports import ReportFolder
from tieout.storage.tables import RevisionStore, save_table


def _replies(spark: SparkSession, data: FeedSource) -> DataFrame:
    return FeedReader.of(spark, data).read(SERVICE_REPLIES)


def report_columns(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Extract each report's visible columns from its arbitrarily nested category tree."""
    return nested_reports.extract_report_columns(_replies(spark, data))


def order_report_columns(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Sort each report's columns into the requested order, including custom-period metrics."""
    return nested_reports.order_columns(_replies(spark, data))


def flatten_report_items(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Flatten each report's arbitrarily nested item tree into ordered rows with parent references."""
    return nested_reports.flatten_items(_replies(spark, data))


def report_cells(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Extract the cells of all reports into a single typed, long-format table."""
    return nested_reports.extract_report_cells(_replies(spark, data))


def report_name_levels(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Assign each report row's name to a level based on its depth, as in an indented spreadsheet."""
    return nested_reports.extract_name_levels(_replies(spark, data))


def hide_empty_items(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Drop report rows whose numeric cells are all empty, if the request enables that option."""
    return nested_reports.hide_empty_items(_replies(spark, data))


def holdings_report_table(
    spark: SparkSession, data: FeedSource, *, output_dir: str | None = None
) -> DataFrame:
    """Pivot the cells of all grouped holdings reports into the wide ``holdings`` table."""
    holdings_df = nested_reports.build_holdings_table(_replies(spark, data))
    return save_table(holdings_df, ReportFolder(spark, output_dir).path("holdings"))


def report_subtotal_check(
    spark: SparkSession, data: FeedSource, *, limit: float = 1
) -> DataFrame:
    """Find group rows in holdings reports whose market value differs from the sum of their leaf rows."""
    return nested_reports.find_subtotal_breaks(_replies(spark, data), limit)


def export_wide_reports(
    spark: SparkSession,
    data: FeedSource,
    *,
    hide_empty_rows: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each report as a separate wide CSV with its own column order and one name column per level.

    Executors write ``wide_reports/rev=NNNNNN/<reply id>.csv`` in a single pass. Returns one row per report
    with its header and size. With ``hide_empty_rows``, empty rows are dropped if the request enables that option.
    """
    sheets_df = nested_reports.render_wide_sheets(
        _replies(spark, data), hide_empty_rows
    ).selectExpr(
        "* except (lines)",
        "size(lines) as row_count",
        "reply_id || '.csv' as file_name",
        r"array_join(array(header) || lines, '\n') || '\n' as content",
    )
    with RevisionStore(
        spark, ReportFolder(spark, output_dir).path("wide_reports")
    ).new() as path:
        return write_named_files(sheets_df, path)
