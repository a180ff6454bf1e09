"""Test helpers for building small inputs and comparing results with reference SQL or expected rows."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_feeds import EdgeCaseFeedGenerator
from tieout.sources import schemas
from tieout.sources.schemas import FeedSchema

ALL_FEEDS = [value for value in vars(schemas).values() if isinstance(value, FeedSchema)]

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_feed_table(feed: FeedSchema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the feed's schema from tuples or mappings. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in feed.columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(feed.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_feed_df(
    spark: SparkSession, feed: FeedSchema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_feed_table(feed, rows))


def write_feeds(data_dir: Path, **rows_by_feed: Iterable[Mapping | tuple]) -> str:
    """Write one Parquet file per feed and return the directory. Omitted feeds are written as empty tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed in ALL_FEEDS:
        pq.write_table(
            create_feed_table(feed, rows_by_feed.pop(feed.name, ())),
            data_dir / f"{feed.name}.parquet",
        )
    assert not rows_by_feed, f"unknown feeds: {list(rows_by_feed)}"
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in ALL_FEEDS:
            # Read with Arrow because DuckDB relies on Parquet statistics, which exclude NaN.
            connection.register(
                feed.name, pq.read_table(Path(data_dir) / f"{feed.name}.parquet")
            )
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(actual_df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(column.name, column.type.id) for column in table.schema]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def concurrent_checks(run_check: Callable[[SparkSession, str, str], None]):
    """Create a fixture that submits ``run_check(spark, job, data_dir)`` for each selected test in its module.

    On small data, query planning dominates a job's runtime, so the checks run concurrently. The fixture
    yields a mapping of ``(job, data)`` to futures, from which each test retrieves its own result.
    """

    @pytest.fixture(scope="module")
    def outcomes(spark, request, tmp_path_factory):
        data_dirs = {
            "sample": get_sample_dir("sf0.01"),
            "odd": write_feeds(
                tmp_path_factory.mktemp("odd"), **EdgeCaseFeedGenerator(seed=1).feeds()
            ),
        }
        tests = [
            test
            for test in request.session.items
            if test.module is request.module and "outcomes" in test.fixturenames
        ]
        cases = [
            (test.callspec.params["job"], test.callspec.params["data"])
            for test in tests
        ]
        pool = ThreadPoolExecutor(6)
        yield {
            (job, dataset): pool.submit(run_check, spark, job, data_dirs[dataset])
            for job, dataset in cases
        }
        pool.shutdown(cancel_futures=True)

    return outcomes


def read_report_rows(report_dir: str | Path) -> list[list[str]]:
    """Read the header and rows of a report's latest revision with a standard CSV reader."""
    header, rows = None, []
    for part_file in sorted(max(Path(report_dir).glob("rev=*")).rglob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        rows += data_rows
    return [header, *rows] if header else []


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
