"""Read a firm's input feeds through a single interface, regardless of how they are stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.concurrency import run_concurrently
from tieout.errors import FeedError
from tieout.functions.text import quoted
from tieout.settings import CsvLocation, Profile
from tieout.sources.csv_files import CsvFeed
from tieout.sources.nav_files import NavFolder
from tieout.sources.nav_store import STORE_FOLDER, NavStore
from tieout.sources.schemas import NAV_HISTORY, FeedSchema
from tieout.storage import files
from tieout.storage.tables import PartitionedTable


class _TableFeed:
    """A feed backed by a single table. Date filters are pushed down to the scan."""

    def __init__(
        self, df: DataFrame, schema: FeedSchema, partition_dirs: Sequence[str] = ()
    ):
        missing_columns = [
            column for column in schema.columns if column not in df.columns
        ]
        if missing_columns:
            raise FeedError(
                f"Feed {schema.name} lacks the columns {', '.join(missing_columns)}."
            )
        self.rows = df
        self.day_column = schema.day_column
        self.day_folders = partition_dirs

    def days(self) -> list[date]:
        if self.day_folders:
            return [
                date.fromisoformat(partition_dir.rpartition("=")[2])
                for partition_dir in self.day_folders
            ]
        days_df = (
            self.rows.select(F.col(self.day_column).cast("date")).dropna().distinct()
        )
        return sorted(day for (day,) in days_df.collect())

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return (
            self.rows
            if days is None
            else self.rows.where(F.col(self.day_column).isin(*days))
        )


class LandedFeed(PartitionedTable):
    """A feed in the landing zone. Each date partition resolves to its latest delivery, including extra columns."""

    def __init__(self, spark: SparkSession, client_root: str, schema: FeedSchema):
        super().__init__(
            spark, f"{client_root}/{schema.name}", schema.ddl, schema.day_column
        )

    def days(self) -> list[date]:
        return [date.fromisoformat(day) for day in self.partitions()]

    def _conform(self, df: DataFrame) -> DataFrame:
        extra_columns = [
            quoted(column) for column in df.columns if column not in self.schema.names
        ]
        return df.select(*self.schema.names, *extra_columns)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return super()._load(paths)
        df = self.spark.read.option("basePath", self.root).parquet(
            *paths, mergeSchema=True
        )
        return self._conform(df.drop("rev"))


class FeedReader:
    """Reads feeds, casts them to their declared schemas and fails if a required column is missing.

    Sources are resolved in order: the CSV location configured in ``csv``, the Parquet file or directory
    ``<root>/<feed>.parquet``, then the landed table ``<root>/<feed>``. NAV history can also be read
    from downloads in ``<root>/nav_history/<environment>``. Extra columns are kept after the schema
    columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        csv: Mapping[str, CsvLocation] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.csv = csv or {}
        self._sources = {}
        self._days = {}

    @classmethod
    def of(cls, spark: SparkSession, data: FeedSource) -> FeedReader:
        """Resolve a job's ``data`` argument to a ``FeedReader``."""
        if isinstance(data, Profile):
            return cls(spark, data.data_dir, data.csv)
        return data if isinstance(data, FeedReader) else cls(spark, data)

    def raw(self, feed: FeedSchema, days: Sequence[date] | None = None) -> DataFrame:
        """Read the feed cast to its schema but otherwise uncleaned, optionally filtered to ``days``."""
        df = self._source(feed).read(days)
        cast_exprs = [
            f"cast({column} as {data_type}) as {column}"
            for column, data_type in feed.columns.items()
        ]
        extra_columns = [
            quoted(column) for column in df.columns if column not in feed.columns
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)

    def read(self, feed: FeedSchema, days: Sequence[date] | None = None) -> DataFrame:
        """Read the feed like ``raw``, but replace NaN with null, as all operators expect."""
        return feed.without_nan(self.raw(feed, days))

    def read_all(
        self, *feeds: FeedSchema, days: Sequence[date] | None = None
    ) -> list[DataFrame]:
        """Call ``read`` for multiple feeds, listing and validating their files concurrently."""
        return run_concurrently(
            self.spark, [partial(self.read, feed, days) for feed in feeds]
        )

    def days(
        self, feed: FeedSchema, since: date = date.min, until: date = date.max
    ) -> list[date]:
        """Return the feed's delivery dates in ascending order."""
        if feed.name not in self._days:
            self._days[feed.name] = self._source(feed).days()
        return [day for day in self._days[feed.name] if since <= day <= until]

    def since(self, feed: FeedSchema, start_date: date) -> DataFrame:
        """Read the feed's deliveries on or after ``start_date``."""
        if isinstance(self._source(feed), _TableFeed):
            return self.read(feed).where(F.col(feed.day_column) >= start_date)
        return self.read(feed, self.days(feed, since=start_date))

    def latest(self, feed: FeedSchema, until: date | None = None) -> DataFrame:
        """Read the feed's latest delivery, on or before ``until`` if given."""
        return self.read(feed, self.days(feed, until=until or date.max)[-1:])

    def check(self, feeds: Sequence[FeedSchema], as_of_date: date) -> None:
        """Validate that each feed's latest delivery as of ``as_of_date`` has all required columns."""

        def validate_feed(feed: FeedSchema) -> None:
            if isinstance(self._source(feed), CsvFeed):
                self.latest(feed, as_of_date)

        run_concurrently(self.spark, [partial(validate_feed, feed) for feed in feeds])

    def _source(self, feed: FeedSchema) -> _TableFeed | CsvFeed | LandedFeed:
        if feed.name not in self._sources:
            self._sources[feed.name] = self._find(feed)
        return self._sources[feed.name]

    def _find(self, feed: FeedSchema) -> _TableFeed | CsvFeed | LandedFeed:
        if location := self.csv.get(feed.name):
            if feed is NAV_HISTORY:
                return _TableFeed(NavFolder.at(self.spark, location).rows(), feed)
            csv_feed = CsvFeed(self.spark, feed, location)
            return csv_feed if csv_feed.is_dated else _TableFeed(csv_feed.read(), feed)
        path = f"{self.root}/{feed.name}.parquet"
        if files.exists(self.spark, path):
            partition_dirs = (
                files.glob(self.spark, f"{path}/{feed.day_column}=[0-9]*")
                if feed.day_column
                else ()
            )
            return _TableFeed(self.spark.read.parquet(path), feed, partition_dirs)
        if feed.day_column and files.exists(self.spark, f"{self.root}/{feed.name}"):
            return LandedFeed(self.spark, self.root, feed)
        if feed is NAV_HISTORY and (
            store_paths := files.glob(
                self.spark, f"{self.root}/{feed.name}/*/{STORE_FOLDER}"
            )
        ):
            nav_dfs = [
                NavStore(self.spark, store_path).as_feed(
                    environment=store_path.split("/")[-2]
                )
                for store_path in store_paths
            ]
            return _TableFeed(
                reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), nav_dfs
                ),
                feed,
            )
        raise FeedError(f"Feed {feed.name} was not found in {self.root}.")


# Accepted job inputs: a feed directory path, a profile that points to one, or an existing reader.
FeedSource = str | Profile | FeedReader
