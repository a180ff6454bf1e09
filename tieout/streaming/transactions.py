"""Streaming jobs that process custodian transactions and audit their loads into the book."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import utc_hour_start
from tieout.operators.load_audit import (
    get_auditable_loads,
    find_loads_without_recent_source,
)
from tieout.operators.series import collect_distinct_days
from tieout.sources.schemas import CUSTODIAN_TRANSACTIONS
from tieout.storage.scratch import cached
from tieout.storage.tables import (
    AppendTable,
    MergedTable,
    date_to_watermark,
    watermark_to_date,
)
from tieout.streaming.job import StreamJob

# Deduplication key: rows that match on these columns are the same version of a transaction.
_VERSION_KEY_COLUMNS = [
    "transaction_guid",
    "posted_at",
    "account_code",
    "security_id1",
    "transaction_code",
    "quantity",
    "amount",
]


class TransactionDeduplicator(StreamJob):
    """Emits each transaction version exactly once, regardless of how often or how late it is redelivered.

    Seen versions are tracked in Spark's state store. Deduplication uses an aggregation instead of
    ``dropDuplicates``, which would shuffle all duplicates of a row to one task before discarding any.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        version_schema = ", ".join(
            f"{name} {CUSTODIAN_TRANSACTIONS.columns[name]}"
            for name in _VERSION_KEY_COLUMNS
        )
        self._versions = AppendTable(spark, f"{self.root}/versions", version_schema)
        self._quarantine = AppendTable(
            spark,
            f"{self.root}/quarantine",
            f"{CUSTODIAN_TRANSACTIONS.ddl}, copies bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # The batch timestamp identifies the micro-batch and is stable across replays.
        with_guid = stream.where("transaction_guid is not null").withColumn(
            "batch_time", F.current_timestamp()
        )
        versions = with_guid.groupBy(*_VERSION_KEY_COLUMNS).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        # Rows without a GUID are never deduplicated across batches, so they bypass the state store.
        missing_guid = stream.where("transaction_guid is null").withColumn(
            "is_new", F.lit(True)
        )
        return versions.unionByName(missing_guid, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.where("is_new")) as new_rows:
            # Force full evaluation so the state store advances even if both writes are skipped as replays.
            new_rows.count()
            missing_guid_groups = new_rows.where("transaction_guid is null").groupBy(
                *CUSTODIAN_TRANSACTIONS.columns
            )
            quarantined = missing_guid_groups.agg(F.count("*").alias("copies"))
            self._side_by_side(
                lambda: self._versions.append(
                    new_rows.where("transaction_guid is not null"), batch_id
                ),
                lambda: self._quarantine.append(quarantined, batch_id),
            )

    def versions(self) -> DataFrame:
        """Return all distinct transaction versions seen so far."""
        return self._versions.read()

    def quarantine(self) -> DataFrame:
        """Return rows without a GUID, with their per-batch occurrence count in ``copies``."""
        return self._quarantine.read()


class LatePostingMonitor(StreamJob):
    """Counts postings per UTC hour and records late arrivals in a separate table.

    A row is late if it was posted more than ``allowed_delay`` before the latest posting in any earlier
    batch. An event-time watermark defines lateness the same way, but would silently drop these rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, root)
        self.allowed_delay = allowed_delay
        self._late_rows = AppendTable(
            spark, f"{self.root}/late_rows", CUSTODIAN_TRANSACTIONS.ddl
        )
        counts_schema = (
            "hour_start timestamp, on_time bigint, late bigint, newest timestamp"
        )
        self._counts = MergedTable(
            spark, f"{self.root}/hourly_counts", counts_schema, self._add_up
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delay_micros = self.allowed_delay // timedelta(microseconds=1)
        (cutoff_micros,) = (
            self._counts.read()
            .selectExpr(f"unix_micros(max(newest)) - {delay_micros}")
            .first()
        )
        is_late = (F.unix_micros("posted_at") < cutoff_micros).eqNullSafe(True)
        posting_counts = batch.where("posted_at is not null").select(
            utc_hour_start(F.col("posted_at")),
            (~is_late).cast("bigint"),
            is_late.cast("bigint"),
            "posted_at",
        )
        # Write the counts last because they advance the lateness cutoff.
        self._late_rows.append(batch.where(is_late), batch_id)
        self._counts.add(posting_counts.toDF(*self._counts.schema.names), batch_id)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
            F.max("newest").alias("newest"),
        )

    def hourly_counts(self) -> DataFrame:
        """Return on-time and late posting counts by posting hour."""
        return self._counts.read().drop("newest")

    def late_rows(self) -> DataFrame:
        """Return the late rows, unmodified."""
        return self._late_rows.read()


class LoadAudit(StreamJob):
    """Emits an alert for each loaded transaction with no source record in the lookback window.

    The input is the union of the book and custodian streams built by ``events``; each must arrive in
    date order. Both are stored partitioned by date. A day's loads are audited once both streams have
    advanced past that day, so either may run ahead. Call ``close`` to audit the remaining loads after
    both have ended. Late loads for an already audited day are audited on arrival.
    """

    def __init__(self, spark: SparkSession, root: str, lookback_days: int = 5):
        super().__init__(spark, root)
        self.lookback_days = lookback_days
        load_schema = "transaction_id bigint, load_date date, custodian_account_id string, transaction_guid string"
        self._loads = AppendTable(spark, f"{self.root}/loads", load_schema, "load_date")
        self._originals = AppendTable(
            spark,
            f"{self.root}/originals",
            "transaction_guid string, snapshot_date date",
            "snapshot_date",
        )
        self._alerts = AppendTable(spark, f"{self.root}/alerts", load_schema)
        self._straggler_alerts = AppendTable(
            spark, f"{self.root}/straggler_alerts", load_schema
        )

    @staticmethod
    def events(
        book_transactions: DataFrame, custodian_transactions: DataFrame
    ) -> DataFrame:
        """Union both streams. Rows with a ``load_date`` are loads; the rest are source records."""
        loads = get_auditable_loads(book_transactions)
        loads = loads.select(
            "transaction_id", "load_date", "custodian_account_id", "transaction_guid"
        )
        source_records = custodian_transactions.select(
            "transaction_guid", "snapshot_date"
        )
        return loads.unionByName(source_records, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if (
            last_audited_date := watermark_to_date(self._alerts.mark)
        ) and not self._loads.has_reached(batch_id):
            late_loads = batch.where(F.col("load_date") <= last_audited_date)
            if days := collect_distinct_days(late_loads, "load_date"):
                self._straggler_alerts.append(
                    self._without_original(late_loads, days), batch_id
                )
        self._side_by_side(
            lambda: self._loads.append(batch.where("load_date is not null"), batch_id),
            lambda: self._originals.append(
                batch.where("snapshot_date is not null"), batch_id
            ),
        )
        latest_partitions = [
            table.partitions()[-1:] for table in (self._loads, self._originals)
        ]
        if all(latest_partitions):
            self._judge(
                until=date.fromisoformat(min(latest_partitions)[0]) - timedelta(days=1)
            )

    def close(self) -> None:
        """Audit all pending loads. Call this only when no more rows will arrive for their dates."""
        self._judge(until=date.max)

    def _judge(self, until: date) -> None:
        last_audited_date = watermark_to_date(self._alerts.mark) or date.min
        pending_days = [
            day
            for day in map(date.fromisoformat, self._loads.partitions())
            if last_audited_date < day <= until
        ]
        if pending_days:
            self._alerts.append(
                self._without_original(self._loads.read(pending_days), pending_days),
                date_to_watermark(pending_days[-1]),
            )

    def _without_original(self, loads: DataFrame, load_days: list[date]) -> DataFrame:
        lookback_window = {
            day - timedelta(days=offset)
            for day in load_days
            for offset in range(self.lookback_days + 1)
        }
        return find_loads_without_recent_source(
            loads, self._originals.read(lookback_window), self.lookback_days
        )

    def alerts(self) -> DataFrame:
        """Return the loads audited so far that have no matching source record."""
        return self._alerts.read().union(self._straggler_alerts.read())
