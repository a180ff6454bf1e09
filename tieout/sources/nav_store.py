"""Resumable download and storage of each entity's NAV history."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.errors import FeedError
from tieout.operators import entities as entity_ops
from tieout.operators.entities import (
    ENTITY_LIST_SCHEMA,
    ENTITY_LIST_COLUMNS,
    SERVICE_ID_COLUMNS,
)
from tieout.operators.joins import anti_join
from tieout.operators.nav_comparison import level_id_header
from tieout.operators.nav_history import collect_distinct_measures
from tieout.operators.nested_reports import (
    NAV_COLUMNS_TYPE,
    NAV_ROWS_TYPE,
    nav_columns,
    nav_rows,
    nav_value,
    parse_replies,
)
from tieout.operators.sizing import get_shuffle_partitions
from tieout.sources.schemas import NAV_HISTORY
from tieout.sources.service import HTTP_NOT_READY, ReportService
from tieout.storage.tables import AppendTable, SnapshotTable

STORE_FOLDER = "nav_store"

_ENTITY_SCHEMA = "entity_level string, entity_key string, entity_id string"
_OUTCOME_SCHEMA = (
    f"{_ENTITY_SCHEMA}, tries int, reply_id bigint, http_status int, outcome string"
)
_REPLIES_SCHEMA = f"{_OUTCOME_SCHEMA}, response_json string, run int, slice int"
_HISTORIES_SCHEMA = f"{_ENTITY_SCHEMA}, reply_id bigint, run int, nav_columns {NAV_COLUMNS_TYPE}, nav_rows {NAV_ROWS_TYPE}"


def _split_by_hash_range(
    entities_df: DataFrame, batch_sizes: Iterator[int]
) -> Iterator[DataFrame]:
    """Split the entities into batches by hash range, with approximate sizes taken from ``batch_sizes``."""
    entity_count, start = entities_df.count(), 0
    while start < entity_count:
        stop = start + next(batch_sizes)
        yield entities_df.where(
            F.pmod(F.xxhash64(*SERVICE_ID_COLUMNS), F.lit(entity_count)).between(
                start, stop - 1
            )
        )
        start = stop


class NavStore:
    """Stores the entity list, raw responses and flattened histories for one environment, currency and report date.

    Each call to ``fetch`` or ``download`` is a *run*. A download commits its entities in batches (the ``slice``
    column), so an interruption loses only the batch in progress. Raw responses are persisted before they are
    flattened, so a downstream failure never requires calling the service again. Each entity's history is a
    single row in an atomically committed revision, so it is never partially stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._listing = SnapshotTable(spark, f"{root}/entities", ENTITY_LIST_SCHEMA)
        self._replies = AppendTable(spark, f"{root}/replies", _REPLIES_SCHEMA)
        self._histories = AppendTable(spark, f"{root}/histories", _HISTORIES_SCHEMA)

    def listing(self, service: ReportService) -> DataFrame:
        """Return the stored entity list, fetching it from the service only if none exists."""
        return self._listing.read_or_build(
            lambda: entity_ops.parse_entity_pages(service.listing_pages())
        )

    def pending(self, entities_df: DataFrame) -> DataFrame:
        """Return the entities that have no stored history."""
        return anti_join(entities_df, self._histories.read(), ENTITY_LIST_COLUMNS)

    def fetch(
        self,
        entities_df: DataFrame,
        service: ReportService,
        currency: str,
        report_date: date,
    ) -> DataFrame:
        """Request each entity's report in a single batch, persist the final responses and return their outcomes."""
        responses_df = self._fetch_slice(
            entities_df,
            service,
            currency,
            report_date,
            self._next_run(currency, report_date),
        )
        return responses_df.drop("response_json", "run", "slice")

    def download(
        self,
        entities_df: DataFrame,
        service: ReportService,
        currency: str,
        report_date: date,
    ) -> None:
        """Download and store the missing histories. Entities without a valid response remain pending."""
        run_id = self._next_run(currency, report_date)
        self._flatten_leftovers()
        pending_df = self.pending(entities_df)
        for pass_service in service.passes():
            watermark = self._replies.mark or 0
            for batch_df in _split_by_hash_range(
                pending_df, pass_service.slice_sizes()
            ):
                self._flatten(
                    self._fetch_slice(
                        batch_df, pass_service, currency, report_date, run_id
                    )
                )
            needs_retry = (F.col("tries") > 0) & (
                F.coalesce("http_status", F.lit(HTTP_NOT_READY)) == HTTP_NOT_READY
            )
            pending_df = (
                self.outcomes()
                .where((F.col("slice") > watermark) & needs_retry)
                .select(*ENTITY_LIST_COLUMNS)
            )

    def _next_run(self, currency: str, report_date: date) -> int:
        metadata = self._replies.notes
        if metadata and metadata["report"] != [currency, str(report_date)]:
            raise FeedError(
                "This folder holds reports in {} for {}; download into another.".format(
                    *metadata["report"]
                )
            )
        return metadata.get("run", 0) + 1

    def _fetch_slice(
        self,
        entities_df: DataFrame,
        service: ReportService,
        currency: str,
        report_date: date,
        run_id: int,
    ) -> DataFrame:
        batch_id = (self._replies.mark or 0) + 1
        responses_df = service.final_replies(
            entity_ops.build_nav_requests(entities_df, currency, report_date)
        )
        outcomes_df = entity_ops.with_outcome(entities_df, responses_df).withColumns(
            {"run": F.lit(run_id), "slice": F.lit(batch_id)}
        )
        self._replies.append(
            outcomes_df,
            batch_id,
            {"run": run_id, "report": [currency, str(report_date)]},
        )
        return self._replies.read_at(batch_id)

    def _flatten(self, responses_df: DataFrame) -> None:
        # Repartition for parallelism: stored bodies compress into few splits, and shuffling is far cheaper than flattening.
        valid_df = responses_df.where("outcome = 'ok'").repartition(
            get_shuffle_partitions(responses_df.sparkSession), *ENTITY_LIST_COLUMNS
        )
        flattened_df = parse_replies(valid_df).withColumns(
            {"nav_columns": nav_columns(), "nav_rows": nav_rows()}
        )
        self._histories.append(flattened_df, self._replies.mark)

    def _flatten_leftovers(self) -> None:
        """Flatten the latest valid response for each entity that earlier runs fetched but did not flatten."""
        watermark = self._histories.mark or 0
        if watermark < (self._replies.mark or 0):
            valid_df = self.outcomes().where(
                (F.col("slice") > watermark) & (F.col("outcome") == "ok")
            )
            latest_df = (
                self.pending(valid_df)
                .groupBy(*ENTITY_LIST_COLUMNS)
                .agg(F.max("slice").alias("slice"))
            )
            self._flatten(
                self._replies.read()
                .where(F.col("slice") > watermark)
                .join(latest_df, latest_df.columns)
            )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every request across all batches."""
        return self._replies.read().drop("response_json")

    def rows(self) -> DataFrame:
        """Return all stored histories as one time series, with extra column values in ``other_cells``."""
        return self._histories.read().select(
            "entity_level", "entity_key", "reply_id", F.inline("nav_rows")
        )

    def history(self) -> DataFrame:
        """Return ``rows`` with only the standard measures."""
        return self.rows().drop("other_cells")

    def measures(self) -> list[tuple[str, str]]:
        """Return the distinct (entity level, category id) pairs of the numeric columns in the stored reports."""
        columns_df = self._histories.read().select(
            "entity_level", F.inline("nav_columns")
        )
        return collect_distinct_measures(
            columns_df.where("is_numeric").select("entity_level", "category_id")
        )

    def as_feed(self, environment: str) -> DataFrame:
        """Return the stored histories as ``nav_history`` feed rows for ``environment``, with extra measures last."""
        header = F.concat_ws(
            ",", level_id_header(), F.lit(",".join(NAV_HISTORY.titles.values()))
        )
        file_name = F.concat("entity_key", F.lit(".csv"))
        file_metadata = {
            "environment": F.lit(environment),
            "file_name": file_name,
            "file_header": header,
        }
        category_ids = {
            category_id.lower().replace("-", "_"): category_id
            for _, category_id in self.measures()
        }
        extra_measures = [
            nav_value(category_ids[name]).alias(name)
            for name in category_ids
            if name not in NAV_HISTORY.columns
        ]
        return (
            self.rows()
            .withColumns(file_metadata)
            .select(*NAV_HISTORY.columns, *extra_measures)
        )

    def inventory(self) -> DataFrame:
        """Return one row per stored entity with its row count, date range and the run that stored it."""
        return self._histories.read().select(
            *ENTITY_LIST_COLUMNS,
            F.size("nav_rows.nav_date").cast("bigint").alias("rows_stored"),
            F.array_min("nav_rows.nav_date").alias("first_date"),
            F.array_max("nav_rows.nav_date").alias("last_date"),
            F.col("run").alias("stored_in_run"),
        )
