"""Sorted CSV reports with headers: ``<root>/<YYYY-MM-DD>/<report>/rev=NNNNNN/part-*.csv``.

Reading a report's part files in name order preserves the sort order. Each part file starts with the header.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tieout.concurrency import run_concurrently
from tieout.errors import FeedError
from tieout.storage import files
from tieout.storage.scratch import materialize, new_scratch_path
from tieout.storage.tables import RevisionStore, create_empty_dataframe, save_table

# Standard CSV: quotes are escaped by doubling, and whitespace and timestamp precision are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A null sentinel that never occurs in the data lets the reader distinguish an empty field (null) from "" (empty string).
_CSV_READ_BACK_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffff",
}

_DATED_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


@dataclass(frozen=True)
class ReportSpec:
    """A report's name and output format.

    Rows are sorted by ``order``, ascending with nulls last. ``titles`` maps column names to header
    names. With ``skip_empty``, an empty result writes no files, not even a header. ``stamp`` is a fingerprint
    of the settings that produced the report; it is saved with each revision and checked by ``is_current``.
    """

    name: str
    order: Sequence[str]
    titles: Mapping[str, str] = field(default_factory=dict)
    skip_empty: bool = False
    stamp: str | None = None

    @classmethod
    def named_after(
        cls, *parts: str, order: Sequence[str], titles: Mapping[str, str]
    ) -> ReportSpec:
        """Create a spec named from labels or data values, escaping unsafe characters to prevent path traversal."""
        return cls(
            re.sub(r"[^\w.-]", lambda match: f"~{ord(match[0]):x}", "_".join(parts)),
            order,
            titles,
        )

    def stamped(self, fingerprint: str) -> ReportSpec:
        return replace(self, stamp=fingerprint)

    def title(self, column: str) -> str:
        return self.titles.get(column, column)

    def lay_out(self, df: DataFrame, first_by: Sequence[str] = ()) -> DataFrame:
        """Sort the rows and rename the columns to their header names."""
        # Break ties by input partition id so that a skewed sort key can be split across tasks.
        order = [F.asc_nulls_last(column) for column in self.order]
        sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
            *first_by, *order, "_origin"
        )
        return sorted_df.drop("_origin").toDF(*map(self.title, df.columns))


class ReportFolder:
    """A job's output directory. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _issues(self, report: ReportSpec, day: date | None) -> RevisionStore:
        return RevisionStore(
            self.spark, self.path(f"{day}/{report.name}" if day else report.name)
        )

    def write(self, report: ReportSpec, df: DataFrame, day: date | None = None) -> None:
        """Write a new report revision. Sorting evaluates ``df`` twice, so materialize expensive inputs first."""
        if report.skip_empty and df.isEmpty():
            self._withdraw(report, day)
            return
        with self._issues(report, day).new() as path:
            report.lay_out(df).write.options(**CSV_WRITE_OPTIONS).csv(path)
            if report.stamp:
                files.create_file(self.spark, f"{path}/_STAMP_{report.stamp}")

    def write_all(
        self, reports: Iterable[tuple[ReportSpec, DataFrame]], day: date | None = None
    ) -> None:
        """Write multiple reports concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, report, df, day) for report, df in reports]
        )

    def write_by_day(self, report: ReportSpec, df: DataFrame, day_column: str) -> None:
        """Write the report in a single pass, with a ``day=YYYY-MM-DD`` partition for each day that has rows."""
        if df.isEmpty():
            self._withdraw(report, None)
            return
        with self._issues(report, None).new() as path:
            sorted_df = report.lay_out(
                df.withColumn("day", F.col(day_column)), first_by=["day"]
            )
            sorted_df.write.options(**CSV_WRITE_OPTIONS).partitionBy("day").csv(path)

    def save_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save each DataFrame as a Parquet table with the given name, and return the saved tables."""
        return run_concurrently(
            self.spark,
            [partial(save_table, df, self.path(name)) for name, df in tables.items()],
        )

    def _withdraw(self, report: ReportSpec, day: date | None) -> None:
        """Supersede the previous revision, if any, with an empty one so stale results are no longer read."""
        revisions = self._issues(report, day)
        if revisions.latest():
            with revisions.new() as path:
                files.make_folder(self.spark, path)

    def publish(
        self, report: ReportSpec, df: DataFrame, day: date | None = None
    ) -> DataFrame:
        """Materialize ``df``, write the report and return the materialized DataFrame."""
        materialized_df = materialize(df)
        self.write(report, materialized_df, day)
        return materialized_df

    def locate(self, report: ReportSpec, day: date | None = None) -> str | None:
        """Return the path of the report's latest committed revision, or None if there is none."""
        revision = self._issues(report, day).latest()
        return revision and revision.path

    def is_current(self, report: ReportSpec, day: date | None = None) -> bool:
        """Return whether the report exists and its latest revision matches the spec's ``stamp``, if set."""
        path = self.locate(report, day)
        return bool(path) and (
            not report.stamp
            or files.exists(self.spark, f"{path}/_STAMP_{report.stamp}")
        )

    def days(self, report: ReportSpec, until: date = date.max) -> list[date]:
        """Return the dates up to and including ``until`` that have a committed revision, oldest first."""
        revisions = RevisionStore(
            self.spark, self.path(f"{_DATED_FOLDER_GLOB}/{report.name}")
        ).finished()
        days = {
            date.fromisoformat(revision.path.split("/")[-3]) for revision in revisions
        }
        return sorted(day for day in days if day <= until)

    def read(
        self, report: ReportSpec, schema: StructType, day: date | None = None
    ) -> DataFrame:
        """Read the report's latest revision, with values exactly as they were written."""
        path = self.locate(report, day)
        if path is None:
            raise FeedError(
                f"There is no finished report {report.name} for {day} in {self.root}."
            )
        csv_schema = StructType(
            [
                StructField(report.title(column.name), column.dataType)
                for column in schema
            ]
        )
        reader = self.spark.read.schema(csv_schema).options(
            **_CSV_READ_BACK_OPTIONS, mode="FAILFAST"
        )
        return reader.csv(path).toDF(*schema.names)

    def first_fields(self, report: ReportSpec, day: date | None = None) -> DataFrame:
        """Read the report's first column as ``first_field``, with empty values as null. A missing report has no rows."""
        path = self.locate(report, day)
        reader = self.spark.read.schema("first_field string").options(
            **CSV_DIALECT, multiLine=True
        )
        return (
            reader.csv(path)
            if path
            else create_empty_dataframe(self.spark, "first_field string")
        )

    def row_count(self, report: ReportSpec, day: date | None = None) -> DataFrame:
        """Return a single-row DataFrame with the report's data ``row_count``, or 0 if the report is missing."""
        return self.first_fields(report, day).agg(F.count("*").alias("row_count"))
