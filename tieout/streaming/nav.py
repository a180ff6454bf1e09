"""Streaming job that processes NAV responses from the reporting service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.entities import SERVICE_ID_COLUMNS
from tieout.operators.nested_reports import NAV_ROWS_TYPE, nav_rows, parse_replies
from tieout.sources.schemas import SERVICE_REPLIES
from tieout.sources.service import NAV_ENDPOINT
from tieout.storage.scratch import cached
from tieout.storage.tables import AppendTable, MergedTable
from tieout.streaming.job import StreamJob


class NavHistoryProcessor(StreamJob):
    """Flattens NAV reports, which may arrive out of order, and keeps the latest as each entity's history.

    Each history is stored as a single row, so a newer report replaces it entirely. Empty reports are
    also stored, so that a late-arriving older report cannot supersede them.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._histories = MergedTable(
            spark,
            f"{self.root}/histories",
            f"entity_level string, entity_id string, received_at timestamp, reply_id bigint, nav_rows {NAV_ROWS_TYPE}",
            self._keep_newest,
        )
        self._quarantine = AppendTable(
            spark, f"{self.root}/quarantine", SERVICE_REPLIES.ddl
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = F.col("report").isNotNull() & F.col("entity_id").isNotNull()
        output_columns = {
            "nav_rows": F.when(is_valid, nav_rows()),
            "response_json": F.when(~is_valid, F.col("response_json")),
        }
        return (
            parse_replies(stream.where(F.col("endpoint") == NAV_ENDPOINT))
            .withColumns(output_columns)
            .drop("report")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as responses:
            self._side_by_side(
                lambda: self._histories.add(
                    responses.where("nav_rows is not null"), batch_id
                ),
                lambda: self._quarantine.append(
                    responses.where("nav_rows is null"), batch_id
                ),
            )

    @staticmethod
    def _keep_newest(reports: DataFrame) -> DataFrame:
        latest_report = F.max_by(
            F.struct("received_at", "reply_id", "nav_rows"),
            F.struct("received_at", "reply_id"),
        )
        return (
            reports.groupBy(*SERVICE_ID_COLUMNS)
            .agg(latest_report.alias("newest"))
            .select(*SERVICE_ID_COLUMNS, "newest.*")
        )

    def history(self) -> DataFrame:
        """Return the NAV rows from the latest report for each entity."""
        history_df = self._histories.read().select(
            "entity_level", "entity_id", "reply_id", F.inline("nav_rows")
        )
        return history_df.drop("other_cells")

    def quarantine(self) -> DataFrame:
        """Return responses that reported success but are missing a report or an entity ID."""
        return self._quarantine.read()
