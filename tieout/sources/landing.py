"""Landing zone for raw daily feeds, stored under ``<root>/<client>/<feed>`` and partitioned by date."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.functions.text import quoted
from tieout.sources.feeds import LandedFeed
from tieout.sources.schemas import BOOK_POSITIONS, CUSTODIAN_FEEDS

_DAILY_FEEDS = {feed.name: feed for feed in (*CUSTODIAN_FEEDS, BOOK_POSITIONS)}


class LandingStore:
    """Landing zone for a single client. ``path`` can be passed to any job as its feed directory."""

    def __init__(self, spark: SparkSession, root: str, client: str):
        self.spark = spark
        self.client = client
        self.path = f"{root.rstrip('/')}/{client}"

    def table(self, feed_name: str) -> LandedFeed:
        return LandedFeed(self.spark, self.path, _DAILY_FEEDS[feed_name])

    def land(self, feed_dfs: Mapping[str, DataFrame]) -> None:
        """Write each feed, replacing only the date partitions present in its data. Empty feeds are skipped."""

        def write_feed(feed_name: str, df: DataFrame) -> None:
            if not df.isEmpty():
                self.table(feed_name).replace(df)

        run_concurrently(
            self.spark,
            [partial(write_feed, feed_name, df) for feed_name, df in feed_dfs.items()],
        )

    def inventory(self) -> DataFrame:
        """Return the total and distinct row counts per feed and snapshot date."""

        def count_rows(feed_name: str) -> DataFrame:
            df = self.table(feed_name).read()
            return (
                df.groupBy(*map(quoted, df.columns))
                .count()
                .groupBy("snapshot_date")
                .agg(
                    F.sum("count").alias("row_count"),
                    F.count("*").alias("distinct_rows"),
                )
                .select(
                    F.lit(self.client).alias("client"),
                    F.lit(feed_name).alias("feed"),
                    "*",
                )
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                self.spark, [partial(count_rows, name) for name in _DAILY_FEEDS]
            ),
        )
