"""Reader for NAV histories stored as one CSV file per entity: ``<root>/<environment>/<level>/<entity>.csv``.

There may be millions of files, each with its own columns and column order, so headers are also read
with Spark. Rows are parsed by position, then mapped to named columns using the header of their
source file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tieout.functions.numbers import nan_to_null
from tieout.functions.text import (
    csv_fields,
    matches_text_filters,
    percent_decode,
    quoted,
)
from tieout.operators.joins import lookup
from tieout.operators.nav_history import COMBINED_FILE_TAG, collect_distinct_measures
from tieout.settings import CsvLocation
from tieout.sources.schemas import LEVEL_ID_HEADERS, NAV_HISTORY
from tieout.storage import files
from tieout.storage.reports import CSV_DIALECT
from tieout.storage.scratch import materialize

_PATH_COLUMNS = ["environment", "entity_level", "file_name"]
_ID_HEADERS = [*LEVEL_ID_HEADERS.values(), "Entity ID"]


def _normalize_header(title: Column) -> Column:
    return F.translate(F.lower(title), " -", "__")


@dataclass
class NavFolder:
    """Reads files under ``root`` whose relative path matches every ``include`` filter and no ``exclude`` filter.

    ``titles`` overrides the header name of a column. Any extra column in any header is treated as a measure,
    named after its header in snake case, with non-numeric values read as null. Hive-style partition
    directories, such as ``environment=staging``, are also supported.
    """

    spark: SparkSession
    root: str
    include: Sequence[str] = (".csv",)
    exclude: Sequence[str] = (COMBINED_FILE_TAG,)
    titles: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, location: CsvLocation) -> NavFolder:
        """Create a reader for a CSV location configured in a profile."""
        include = [".csv", *location.include]
        exclude = [COMBINED_FILE_TAG, *location.exclude]
        return cls(spark, location.path, include, exclude, location.titles)

    def rows(self, strict: bool = True) -> DataFrame:
        """Return all rows as a NAV history. Malformed dates and numbers raise if ``strict``, else become null."""
        on_cast_error = (
            "raise_error('Unreadable value in ' || file)" if strict else "null"
        )
        cast_exprs = [
            f"coalesce(try_cast({name} as {data_type}), if({name} is null, null, {on_cast_error})) as {name}"
            for name, data_type in self._fields.items()
        ]
        extra_exprs = [
            f"try_cast({name} as double) as {name}"
            for name in map(quoted, self._further_measures)
        ]
        df = self._texts.selectExpr(
            *_PATH_COLUMNS, "file_header", *cast_exprs, *extra_exprs
        )
        return df.withColumns(
            {
                name: nan_to_null(name)
                for name, data_type in df.dtypes
                if data_type == "double"
            }
        )

    def files(self) -> DataFrame:
        """Return ``row_count`` and ``is_readable`` for each file, including header-only files."""
        is_readable = " and ".join(
            f"({name} is null or try_cast({name} as {data_type}) is not null)"
            for name, data_type in self._fields.items()
        )
        agg_exprs = [
            F.count("*").alias("row_count"),
            F.bool_and(F.expr(is_readable)).alias("is_readable"),
        ]
        stats_df = self._texts.groupBy("file").agg(*agg_exprs)
        files_df = self._headers.select("file", *_PATH_COLUMNS, "file_header").join(
            stats_df, "file", "left"
        )
        return files_df.fillna({"row_count": 0, "is_readable": True}).drop("file")

    @cached_property
    def _fields(self) -> dict[str, str]:
        names = ["entity_key", *NAV_HISTORY.titles, *self.titles]
        return {name: NAV_HISTORY.columns.get(name, "double") for name in names}

    @cached_property
    def _further_measures(self) -> list[str]:
        known_headers = [
            *_ID_HEADERS,
            *NAV_HISTORY.titles.values(),
            *self.titles.values(),
        ]
        extra_df = self._names.select(F.explode("names").alias("title")).where(
            ~F.col("title").isin("", *known_headers)
        )
        names = collect_distinct_measures(
            extra_df.select(_normalize_header(F.col("title")).alias("name"))
        )
        return [
            name
            for (name,) in names
            if name not in {"file", *NAV_HISTORY.columns, *self._fields}
        ]

    def _relative(self, path_column: str) -> Column:
        return files.strip_path_prefix(self.spark, f"{self.root}/", F.col(path_column))

    def _scan(self, reader: DataFrameReader) -> DataFrame:
        """Read the matching files and add a ``file`` column. Other files are pruned and never opened."""
        path_filter = matches_text_filters(
            self._relative("_metadata.file_path"), self.include, self.exclude
        )
        df = (
            reader.option("recursiveFileLookup", True)
            .load(self.root)
            .where(path_filter)
        )
        return df.withColumn("file", F.col("_metadata.file_path"))

    def _place_of(self, name: str) -> Column:
        """Return the 1-based position of a field in the header's ``names`` array, or null if it is missing."""
        title = {**NAV_HISTORY.titles, **self.titles}.get(name)
        candidates = [title] if title else _ID_HEADERS if name == "entity_key" else []
        normalized = F.transform("names", _normalize_header)
        positions = [F.array_position("names", c) for c in candidates]
        matches = F.array_remove(
            F.array(*positions, F.array_position(normalized, name)), 0
        )
        return F.get(matches, 0).cast("int")

    @cached_property
    def _names(self) -> DataFrame:
        """One row per ``file``, with its header parsed into the ``names`` array."""
        return materialize(
            self._scan(self.spark.read.format("text"))
            .where("_metadata.file_block_start = 0 and value != ''")
            .withColumn("line_no", F.monotonically_increasing_id())
            .groupBy("file")
            .agg(csv_fields(F.min_by("value", "line_no")).alias("names"))
        )

    @cached_property
    def _headers(self) -> DataFrame:
        def parse_path_segment(index: int) -> Column:
            segment = F.split_part(self._relative("file"), F.lit("/"), F.lit(index))
            key_pattern = "^[a-z_]+="
            return F.when(
                segment.rlike(key_pattern),
                percent_decode(F.regexp_replace(segment, key_pattern, "")),
            ).otherwise(segment)

        return self._names.select(
            "file",
            *[
                parse_path_segment(index).alias(column)
                for index, column in enumerate(_PATH_COLUMNS, 1)
            ],
            F.array_join("names", ",").alias("file_header"),
            F.array(
                *map(self._place_of, [*self._fields, *self._further_measures])
            ).alias("places"),
        )

    @cached_property
    def _texts(self) -> DataFrame:
        """Data rows as raw strings, with file metadata. Materialized so the files are parsed only once."""
        max_columns = self._names.agg(F.max(F.size("names"))).first()[0] or 1
        raw_columns = [f"field_{index}" for index in range(max_columns)]
        reader = self.spark.read.format("csv").schema(
            ", ".join(f"{name} string" for name in raw_columns)
        )
        df = lookup(
            self._scan(reader.options(**CSV_DIALECT, multiLine=True)),
            self._headers,
            ["file"],
            "inner",
        )
        fields = [
            F.elt(F.col("places")[index], *raw_columns).alias(name)
            for index, name in enumerate([*self._fields, *self._further_measures])
        ]
        return materialize(df.select("file", *_PATH_COLUMNS, "file_header", *fields))
