"""Streaming jobs that ingest and reconcile custodian lots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.numbers import Amount
from tieout.operators.break_trends import find_break_episodes
from tieout.operators.positions import HOLDING_KEY, reconcile
from tieout.operators.series import collect_distinct_days
from tieout.settings import DEFAULT_RULES, ReconRules
from tieout.sources.feeds import FeedSource, FeedReader
from tieout.sources.schemas import BOOK_POSITIONS, CUSTODIAN_LOTS, CUSTODIAN_SECURITIES
from tieout.storage.tables import (
    AppendTable,
    MergedTable,
    date_to_watermark,
    watermark_to_date,
)
from tieout.streaming.job import StreamJob


class LotIngestion(StreamJob):
    """Ingests lots into a date-partitioned table and maintains firm-wide control totals per date and security."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._lots = AppendTable(
            spark, f"{self.root}/lots", CUSTODIAN_LOTS.ddl, "snapshot_date"
        )
        self._totals = MergedTable(
            spark,
            f"{self.root}/control_totals",
            "snapshot_date date, security_id string, lots bigint, stale_lots bigint, "
            f"{Amount.ddl('units')}, {Amount.ddl('mv')}",
            self._add_up,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lot_measures = batch.select(
            "snapshot_date",
            "security_id",
            F.lit(1).alias("lots"),
            F.when(F.col("position_date") < F.col("snapshot_date"), 1)
            .otherwise(0)
            .alias("stale_lots"),
            *Amount.of("units").columns("units"),
            *Amount.of("mv_local").columns("mv"),
        )
        self._side_by_side(
            lambda: self._lots.append(batch, batch_id),
            lambda: self._totals.add(lot_measures, batch_id),
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("snapshot_date", "security_id").agg(
            *[F.sum(column).alias(column) for column in ("lots", "stale_lots")],
            *Amount.stored("units").total().columns("units"),
            *Amount.stored("mv").total().columns("mv"),
        )

    def lots(self) -> DataFrame:
        """Return all ingested lots, unmodified."""
        return self._lots.read()

    def control_totals(self) -> DataFrame:
        """Return the lot count, stale lot count, total units and market value per date and security."""
        measures = [
            Amount.stored(measure).to_double().alias(measure)
            for measure in ("units", "mv")
        ]
        return self._totals.read().select(
            "snapshot_date", "security_id", "lots", "stale_lots", *measures
        )


class BreakRegister(StreamJob):
    """Reconciles each day's lots on arrival and maintains one row per holding that has ever had a break.

    Each day's lots must arrive complete, in date order, and after that day's book positions and security
    master, which are read from ``data``. Lots dated on or before the last reconciled day (a late day, an
    additional file or a redelivery) do not update the register and are routed to ``late_lots``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        data: FeedSource,
        rules: ReconRules = DEFAULT_RULES,
    ):
        super().__init__(spark, root)
        self.data = data
        self.rules = rules
        self._late_lots = AppendTable(
            spark, f"{self.root}/late_lots", CUSTODIAN_LOTS.ddl, "snapshot_date"
        )
        # ``follows`` is the previous batch's last date, set only for entries that open on their batch's first date.
        self._register = MergedTable(
            spark,
            f"{self.root}/register",
            "account_id string, security_id string, times_opened int, first_opened_on date, last_opened_on date, "
            "last_seen_on date, days_broken int, follows date",
            self._merge,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last_reconciled_date = watermark_to_date(self._register.mark)
        is_late = (F.col("snapshot_date") <= last_reconciled_date).eqNullSafe(True)
        # Commit late lots first, even if there are none, so a replay cannot misclassify its own dates as late.
        self._late_lots.append(batch.where(is_late), batch_id)
        lots = CUSTODIAN_LOTS.without_nan(batch.where(~is_late))
        if not (days := collect_distinct_days(lots, "snapshot_date")):
            return
        feeds = FeedReader.of(self.spark, self.data)
        recon = reconcile(
            feeds.read(BOOK_POSITIONS, days),
            lots,
            feeds.read(CUSTODIAN_SECURITIES, days),
            self.rules,
        )
        episodes = find_break_episodes(recon, days).select(
            *HOLDING_KEY,
            F.lit(1).alias("times_opened"),
            F.col("opened_on").alias("first_opened_on"),
            F.col("opened_on").alias("last_opened_on"),
            "last_seen_on",
            F.col("days_open").alias("days_broken"),
            F.when(F.col("opened_on") == days[0], last_reconciled_date)
            .cast("date")
            .alias("follows"),
        )
        self._register.add(episodes, date_to_watermark(days[-1]))

    @staticmethod
    def _merge(entries: DataFrame) -> DataFrame:
        """Merge entries into one row per holding, counting a break that spans batches as opened only once."""

        def adjust_times_opened(entry: Column) -> Column:
            is_continuation = F.array_contains(
                "last_days", entry["follows"]
            ).eqNullSafe(True)
            return entry.withField(
                "times_opened", entry["times_opened"] - is_continuation.cast("int")
            )

        opening_entries = F.filter(
            F.transform("entries", adjust_times_opened),
            lambda entry: entry["times_opened"] > 0,
        )
        holdings = entries.groupBy(*HOLDING_KEY).agg(
            F.collect_list(F.struct("times_opened", "last_opened_on", "follows")).alias(
                "entries"
            ),
            F.collect_list("last_seen_on").alias("last_days"),
            F.min(F.struct("first_opened_on", "follows")).alias("first"),
            F.sum("days_broken").cast("int").alias("days_broken"),
        )
        return holdings.select(
            *HOLDING_KEY,
            F.aggregate(
                opening_entries,
                F.lit(0),
                lambda acc, entry: acc + entry["times_opened"],
            ).alias("times_opened"),
            "first.first_opened_on",
            F.array_max(opening_entries["last_opened_on"]).alias("last_opened_on"),
            F.array_max("last_days").alias("last_seen_on"),
            "days_broken",
            "first.follows",
        )

    def register(self) -> DataFrame:
        """Return all holdings that have had a break; ``status`` is open if it persists on the last reconciled date."""
        status = F.when(
            F.col("last_seen_on") == watermark_to_date(self._register.mark), "open"
        ).otherwise("fixed")
        entries = self._register.read().drop("follows")
        return entries.select(
            *HOLDING_KEY, status.alias("status"), *entries.columns[len(HOLDING_KEY) :]
        )

    def late_lots(self) -> DataFrame:
        """Return lots that arrived after their snapshot date had been reconciled."""
        return self._late_lots.read()
