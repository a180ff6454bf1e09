"""Jobs that download NAV histories from the reporting service.

``service`` supplies the responses. It is either a ``LiveService``, which requires a ``report_date``, or by default
a replay of one night's responses from the ``service_replies`` feed. Each output directory holds a single
environment, currency and report date. Other jobs read the downloads in ``<feeds>/nav_history/<environment>``
as the ``nav_history`` feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.operators import entities
from tieout.operators.nav_comparison import compare_downloads
from tieout.plans.nav_comparison import write_per_level
from tieout.settings import (
    BASE_ENVIRONMENT,
    REPLAY_DATE,
    REPORT_CURRENCY,
    TARGET_ENVIRONMENT,
)
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.nav_store import STORE_FOLDER, NavStore
from tieout.sources.schemas import (
    BASELINE_REPLIES,
    NAV_HISTORY,
    SERVICE_REPLIES,
    FeedSchema,
)
from tieout.sources.service import RecordedService, ReportService
from tieout.storage.reports import ReportFolder
from tieout.storage.scratch import materialize


def load_recorded_service(
    spark: SparkSession, data: FeedSource, response_feed: FeedSchema = SERVICE_REPLIES
) -> RecordedService:
    """Return a service that replays the responses recorded in ``response_feed``."""
    return RecordedService(FeedReader.of(spark, data).read(response_feed))


def _resolve_report_date(
    report_date: date | None, service: ReportService | None
) -> date:
    if (
        report_date is None
        and service is not None
        and not isinstance(service, RecordedService)
    ):
        raise ValueError("A download from a live service needs a report_date.")
    return report_date or REPLAY_DATE


def list_entities(
    spark: SparkSession,
    data: FeedSource,
    *,
    service: ReportService | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the service's paginated entity listing and save it as a table that later runs reuse."""
    store = NavStore(spark, ReportFolder(spark, output_dir).path(STORE_FOLDER))
    return store.listing(service or load_recorded_service(spark, data))


def build_report_requests(
    spark: SparkSession,
    data: FeedSource,
    *,
    currency: str = REPORT_CURRENCY,
    report_date: date | None = None,
    service: ReportService | None = None,
) -> DataFrame:
    """Build the request for each listed entity's monthly NAV report since inception."""
    report_date = _resolve_report_date(report_date, service)
    listing = entities.parse_entity_pages(
        (service or load_recorded_service(spark, data)).listing_pages()
    )
    return entities.build_nav_requests(listing, currency, report_date)


def fetch_entity_reports(
    spark: SparkSession,
    data: FeedSource,
    *,
    currency: str = REPORT_CURRENCY,
    report_date: date | None = None,
    service: ReportService | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch and save one raw NAV report per entity, retrying while it is not ready; return the outcomes."""
    service, report_date = service or load_recorded_service(
        spark, data
    ), _resolve_report_date(report_date, service)
    store = NavStore(spark, ReportFolder(spark, output_dir).path(STORE_FOLDER))
    return store.fetch(
        entities.deduplicate_entities(store.listing(service)),
        service,
        currency,
        report_date,
    )


def ingest_nav_history(
    spark: SparkSession,
    data: FeedSource,
    *,
    currency: str = REPORT_CURRENCY,
    report_date: date | None = None,
    allow_list: DataFrame | None = None,
    service: ReportService | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Download every listed entity's nested NAV report and flatten the reports into one time series.

    Entities are saved in batches as the download progresses, and stored entities are never requested again.
    Those without a usable response are recorded and retried on the next run. ``allow_list`` filters entities by
    ``entity_level`` and ``entity_key``. Writes the ``concatenated_<level>`` reports alongside the store.
    """
    report_date = _resolve_report_date(report_date, service)
    service = service or load_recorded_service(spark, data)
    output = ReportFolder(spark, output_dir)
    store = NavStore(spark, output.path(STORE_FOLDER))
    selected_entities = entities.deduplicate_entities(store.listing(service))
    if allow_list is not None:
        selected_entities = entities.filter_allowed_entities(
            selected_entities, allow_list
        )
    store.download(selected_entities, service, currency, report_date)
    history = store.history()
    write_per_level(
        output, "concatenated", history.drop("reply_id", "row_no"), NAV_HISTORY.titles
    )
    return history


def download_and_compare_nav(
    spark: SparkSession,
    data: FeedSource,
    *,
    levels: Sequence[str] | None = None,
    currency: str = REPORT_CURRENCY,
    report_date: date | None = None,
    base_version: str = "base",
    target_version: str = "target",
    base_service: ReportService | None = None,
    target_service: ReportService | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Download two environments concurrently, and compare every numeric column in the base environment's reports.

    The services default to replaying the ``baseline_replies`` and ``service_replies`` feeds. Each has its own
    store, under ``base`` and ``target`` respectively, from which an interrupted run resumes. Writes the
    comparison and its breaks per level.
    """
    output = ReportFolder(spark, output_dir)

    def download(
        side: str, service: ReportService | None, response_feed: FeedSchema
    ) -> NavStore:
        day = _resolve_report_date(report_date, service)
        service = service or load_recorded_service(spark, data, response_feed)
        store = NavStore(spark, output.path(f"{side}/{STORE_FOLDER}"))
        listing = entities.deduplicate_entities(store.listing(service))
        store.download(
            listing.where(F.col("entity_level").isin(*levels)) if levels else listing,
            service,
            currency,
            day,
        )
        return store

    download_args = [
        ("base", base_service, BASELINE_REPLIES),
        ("target", target_service, SERVICE_REPLIES),
    ]
    base_store, target_store = run_concurrently(
        spark, [partial(download, *args) for args in download_args]
    )
    measures = [
        (level, category_id)
        for level, category_id in base_store.measures()
        if not levels or level in levels
    ]
    comparison = materialize(
        compare_downloads(base_store.rows(), target_store.rows(), measures)
    )

    headers = {
        "value_base": f"Value - {base_version}",
        "value_target": f"Value - {target_version}",
    }
    headers |= {
        column: column.capitalize() for column in ("measure", "diff", "reconciled")
    }
    for name, df in {
        "measures": comparison,
        "filtered_measures": comparison.where("not reconciled"),
    }.items():
        sort_columns = ["entity_key", "nav_date", "measure"]
        write_per_level(
            output,
            f"{name}_{base_version}_{target_version}",
            df,
            headers,
            sort_columns,
            levels,
        )
    return comparison


def pending_entities(
    spark: SparkSession,
    data: FeedSource,
    *,
    base: str = BASE_ENVIRONMENT,
    target: str = TARGET_ENVIRONMENT,
    service: ReportService | None = None,
) -> DataFrame:
    """Find entities in the base environment whose NAV history has not yet been downloaded for the target."""
    feeds = FeedReader.of(spark, data)
    listing = entities.parse_entity_pages(
        (service or load_recorded_service(spark, feeds)).listing_pages()
    )
    base_nav, target_nav = (
        feeds.read(NAV_HISTORY).where(F.col("environment") == environment)
        for environment in (base, target)
    )
    return entities.find_entities_without_file(
        entities.filter_allowed_entities(
            entities.deduplicate_entities(listing), base_nav
        ),
        target_nav,
    )
