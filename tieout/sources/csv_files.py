"""CSV feeds, plain or compressed, with columns resolved by header name and parsed as their schema types.

Spark applies an explicit schema by position and would silently swap reordered columns. To avoid this, executors
first scan the files as plain text to get each header and detect multiline fields. Files with the same header
and multiline flag are then parsed together, and those without multiline fields can be split across tasks.
"""

from __future__ import annotations

import csv
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.errors import FeedError
from tieout.functions.dates import compact_date
from tieout.functions.text import matches_text_filters, quoted
from tieout.settings import CsvLocation
from tieout.sources.schemas import FeedSchema
from tieout.storage import files
from tieout.storage.reports import CSV_DIALECT, CSV_WRITE_OPTIONS
from tieout.storage.tables import create_empty_dataframe

DATE_PLACEHOLDER = "{date}"

# Columns populated with the source file's name and path, if the feed schema declares them.
_FILE_COLUMN = "load_file"
_PATH_COLUMN = "file_path"


def format_dated_path(template: str, day: date) -> str:
    return template.replace(DATE_PLACEHOLDER, f"{day:%Y%m%d}")


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files with headers to a new directory, preserving string and numeric values exactly."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)


def write_dated_folders(df: DataFrame, template: str, date_column: str) -> None:
    """Write one new directory per date in a single pass. The date is stored only in the directory name."""
    spark = df.sparkSession
    staging_dir = f"{posixpath.dirname(template.partition(DATE_PLACEHOLDER)[0])}/_staging-{uuid.uuid4().hex}"
    dated_df = df.withColumn(date_column, compact_date(date_column))
    dated_df.write.options(**CSV_WRITE_OPTIONS).partitionBy(date_column).csv(
        staging_dir
    )
    for partition_dir in files.glob(spark, f"{staging_dir}/{date_column}=*"):
        files.commit_folder(
            spark,
            partition_dir,
            template.replace(DATE_PLACEHOLDER, partition_dir.rpartition("=")[2]),
        )


class CsvFeed:
    """Reader for a feed's CSV files, which may differ in column set and column order."""

    def __init__(self, spark: SparkSession, schema: FeedSchema, location: CsvLocation):
        self.spark = spark
        self.schema = schema
        self.location = location
        self.is_dated = DATE_PLACEHOLDER in location.path

    def days(self) -> list[date]:
        """Return the delivery dates from the file listing, without reading any data."""
        files_df = self._chosen("binaryFile", self._matches(None))
        return (
            sorted(day for (day,) in files_df.select(self._day()).distinct().collect())
            if files_df
            else []
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the schema columns, then any extra columns as strings. Skips excluded files and other dates."""
        layouts = self._layouts(self._matches(days))
        if not layouts and not self.is_dated:
            raise FeedError(
                f"Feed {self.schema.name} has no files at {self.location.path}."
            )
        if not layouts:
            return create_empty_dataframe(self.spark, self.schema.ddl)
        dfs = [
            self._read_alike(header, multiline, paths)
            for (header, multiline), paths in layouts.items()
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    @cached_property
    def _root(self) -> str:
        """Static directory prefix of the location, which the include and exclude filters ignore."""
        prefix = re.split(r"[*?\[{]", self.location.path)[0]
        is_dir = prefix == self.location.path and files.is_folder(self.spark, prefix)
        return (prefix if is_dir else posixpath.dirname(prefix) or ".").rstrip("/")

    def _path(self) -> Column:
        """Return the source file path relative to the root. Part files resolve to their parent directory."""
        relative_path = files.strip_path_prefix(
            self.spark, f"{self._root}/", F.col("_metadata.file_path")
        )
        return F.regexp_replace(relative_path, r"/part-\d{5}[^/]*\z", "")

    def _day(self) -> Column:
        prefix, _, _ = self.location.path.partition(DATE_PLACEHOLDER)
        path_suffix = files.strip_path_prefix(
            self.spark, prefix, F.col("_metadata.file_path")
        )
        return F.to_date(F.substring(path_suffix, 1, 8), "yyyyMMdd")

    def _matches(self, days: Sequence[date] | None) -> list[str]:
        patterns = [self.location.path.replace(DATE_PLACEHOLDER, "[0-9]" * 8)]
        if self.is_dated and days is not None:
            patterns = [format_dated_path(self.location.path, day) for day in days]
        return [
            files.literal(path)
            for pattern in patterns
            for path in files.glob(self.spark, pattern)
        ]

    def _chosen(self, file_format: str, paths: list[str]) -> DataFrame | None:
        """Load ``paths`` recursively. The path filter prunes files, so excluded ones are never opened."""
        if not paths:
            return None
        df = (
            self.spark.read.format(file_format)
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return df.where(
            matches_text_filters(
                self._path(), self.location.include, self.location.exclude
            )
        )

    def _layouts(
        self, paths: list[str]
    ) -> dict[tuple[tuple[str, ...], bool], list[str]]:
        """Group the selected files by header and by whether they contain multiline fields."""
        if not (lines_df := self._chosen("text", paths)):
            return {}
        if self.location.first_only:
            files_by_delivery = self._chosen("binaryFile", paths).groupBy(
                *[self._day()] * self.is_dated
            )
            first_paths = [
                row.path
                for row in files_by_delivery.agg(
                    F.min(self._path()).alias("path")
                ).collect()
            ]
            lines_df = lines_df.where(self._path().isin(first_paths))
        # A line that ends inside a quoted field has an odd number of quotes.
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        line_no = F.when(
            F.expr("_metadata.file_block_start = 0 and value != ''"),
            F.monotonically_increasing_id(),
        )
        file_layouts_df = (
            lines_df.select("_metadata.file_path", "value", line_no.alias("line_no"))
            .where(F.col("line_no").isNotNull() | (quote_count % 2 == 1))
            .groupBy("file_path")
            .agg(F.min_by("value", "line_no"), F.bool_or(quote_count % 2 == 1))
        )
        layouts = defaultdict(list)
        for file_path, header_line, multiline in sorted(file_layouts_df.collect()):
            layouts[
                tuple(next(csv.reader([header_line.lstrip("\ufeff")]))), multiline
            ].append(unquote(file_path))
        return layouts

    def _bind(self, header: Sequence[str]) -> dict[str, str]:
        """Map CSV headers to schema columns by configured title, falling back to the normalized header name."""
        titles = {**self.schema.titles, **self.location.titles}
        normalized_titles = {title.lower().replace(" ", "_"): title for title in header}
        column_to_title = {
            column: (
                titles[column]
                if titles.get(column) in header
                else normalized_titles.get(column)
            )
            for column in self.schema.columns
        }
        return {
            title: column
            for column, title in column_to_title.items()
            if title is not None
        }

    def _read_alike(
        self, header: Sequence[str], multiline: bool, paths: list[str]
    ) -> DataFrame:
        column_types = self.schema.columns
        title_to_column = self._bind(header)
        column_exprs = {
            column: F.lit(None).cast(column_types[column])
            for column in self.location.absent
        }
        column_exprs[_PATH_COLUMN] = self._path()
        if self.is_dated:
            column_exprs |= {
                self.schema.day_column: self._day(),
                _FILE_COLUMN: F.substring_index(self._path(), "/", -1),
            }
        missing_columns = [
            column
            for column in column_types
            if column not in column_exprs and column not in title_to_column.values()
        ]
        if missing_columns:
            raise FeedError(
                f"Feed {self.schema.name} at {paths[0]} lacks the columns {', '.join(missing_columns)}."
            )

        read_schema = ", ".join(
            f"{quoted(title)} {column_types.get(title_to_column.get(title), 'string')}"
            for title in header
        )
        options = {
            **CSV_DIALECT,
            "multiLine": multiline,
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        df = (
            self.spark.read.schema(read_schema)
            .options(**options)
            .csv(list(map(files.literal, paths)))
        )
        column_exprs |= {
            column: F.col(quoted(title)) for title, column in title_to_column.items()
        }
        extra_columns = [
            quoted(title) for title in header if title not in title_to_column
        ]
        return df.select(
            *[column_exprs[column].alias(column) for column in column_types],
            *extra_columns,
        )
