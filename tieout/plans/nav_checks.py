"""Jobs that clean saved NAV histories and run data quality checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import nav_history, returns
from tieout.operators.hierarchy import build_weighted_hierarchy
from tieout.operators.nav_history import COMBINED_FILE_TAG
from tieout.plans.summaries import read_master_tables
from tieout.settings import BASE_ENVIRONMENT, TARGET_ENVIRONMENT
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.nav_files import NavFolder
from tieout.sources.schemas import NAV_HISTORY
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize

COMBINED_NAV_REPORT = ReportSpec(
    f"{COMBINED_FILE_TAG}_nav",
    ["entity_key", "nav_date", "entity_level", "environment"],
    {
        "environment": "Environment",
        "entity_level": "Level",
        "entity_key": "Entity ID",
        **NAV_HISTORY.titles,
    },
)


def _read_clean_nav(spark: SparkSession, data: FeedSource) -> DataFrame:
    return nav_history.clean_nav(FeedReader.of(spark, data).read(NAV_HISTORY))


def combine_nav_files(
    spark: SparkSession,
    nav_dir: str,
    *,
    include: Sequence[str] = (".csv",),
    exclude: Sequence[str] = (COMBINED_FILE_TAG,),
    all_measures: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine a directory tree of per-entity NAV files into one report, mapping columns by each file's header.

    Set ``all_measures`` to include any extra columns beyond the standard seven.
    """
    nav = NavFolder(spark, nav_dir, include, exclude).rows()
    selected_nav = nav if all_measures else nav.select(*NAV_HISTORY.columns)
    return ReportFolder(spark, output_dir).publish(
        COMBINED_NAV_REPORT, selected_nav.drop("file_name", "file_header")
    )


def clean_nav_history(
    spark: SparkSession, data: FeedSource, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the saved NAV histories to one row per environment, entity and date.

    Writes the ``clean_nav`` and ``rejected_nav`` tables; the latter includes each row's rejection reason.
    """
    nav = FeedReader.of(spark, data).read(NAV_HISTORY)
    output = ReportFolder(spark, output_dir)
    check_results = materialize(nav_history.check_nav_consistency(nav))
    tables = {
        "clean_nav": nav_history.filter_consistent_nav(check_results),
        "rejected_nav": nav_history.get_rejected_nav(nav, check_results),
    }
    clean_nav, _ = output.save_tables(tables)
    return clean_nav


def unpivot_nav_measures(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Unpivot the NAV history from wide to long format, with one row per measure."""
    return nav_history.unpivot_measures(FeedReader.of(spark, data).read(NAV_HISTORY))


def nav_roll_forward_check(
    spark: SparkSession, data: FeedSource, *, limit: float = 1
) -> DataFrame:
    """Find months in which the opening value plus additions and gain does not match the closing value."""
    return nav_history.find_roll_forward_breaks(_read_clean_nav(spark, data), limit)


def nav_hierarchy_check(
    spark: SparkSession, data: FeedSource, *, limit: float = 1
) -> DataFrame:
    """Check that each client's and household's reported value equals the sum of its accounts."""
    feeds = FeedReader.of(spark, data)
    return nav_history.reconcile_with_account_totals(
        _read_clean_nav(spark, feeds),
        build_weighted_hierarchy(*read_master_tables(feeds)),
        limit,
    )


def linked_return_gap(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
) -> DataFrame:
    """Compound each entity's monthly returns in two environments and show when they start to diverge."""
    return returns.compute_linked_return_gap(_read_clean_nav(spark, data), base, target)


def money_weighted_return(spark: SparkSession, data: FeedSource) -> DataFrame:
    """Compute each entity's annual money-weighted return, as a cross-check on the reported returns."""
    return returns.compute_money_weighted_return(_read_clean_nav(spark, data))


def nav_return_outliers(
    spark: SparkSession, data: FeedSource, *, environment: str = BASE_ENVIRONMENT
) -> DataFrame:
    """Model each account's monthly return against its peers, and flag outliers as probable data errors."""
    return returns.find_return_outliers(
        nav_history.filter_account_nav(_read_clean_nav(spark, data), environment)
    )
