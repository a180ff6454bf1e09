"""Tests that tables and reports tolerate failed writes and replays without losing committed data."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_feeds import TEXTS
from tests.support import (
    assert_same_table,
    create_feed_df,
    read_report_rows,
    collect_sorted_rows,
)
from tieout.sources.landing import LandingStore
from tieout.sources.schemas import CUSTODIAN_CLIENTS
from tieout.storage import files
from tieout.storage.reports import ReportSpec, ReportFolder
from tieout.storage.scratch import materialize
from tieout.storage.tables import AppendTable, MergedTable, PartitionedTable

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in range(17, 21))


def at(day, hour=0):
    return datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def list_latest_partitions(path):
    return sorted(folder.name for folder in max(Path(path).glob("rev=*")).glob("*=*"))


def test_failed_write_leaves_table_unchanged_and_retry_is_idempotent(spark, out):
    table = AppendTable(spark, out, "id bigint")
    table.append(spark.range(2), mark=0)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(2, 9).where(
                F.assert_true(F.col("id") < 8, "disk full").isNull()
            ),
            mark=1,
        )
    assert (table.mark, table.read().count()) == (0, 2)
    for _ in range(2):
        table.append(spark.range(2, 9), mark=1)
    assert (table.mark, table.read().count()) == (1, 9)


def test_partition_can_be_overwritten_with_empty_dataframe(spark, out):
    table = PartitionedTable(spark, out, "id bigint, part int", "part")
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    table.replace(df)
    table.replace(df.limit(0), partitions=[1])
    assert collect_sorted_rows(table.read()) == [(0, 0), (2, 0)]
    assert table.read([1]).isEmpty() and table.partitions() == ["0", "1"]
    assert table.superseded() == []
    table.replace(df.where("part = 0"))
    assert [Path(folder).name for folder in table.superseded()] == ["rev=000001"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    file_path, *_ = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_report_round_trips_exactly_and_sorts_nulls_last(spark, out):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [*TEXTS, "\r", "#comment", '"', "\\N"]
    df = spark.range(1).select(
        F.explode(F.lit(texts)).alias("text"), F.lit(0.1 + 0.2).alias("number")
    )
    report = ReportSpec("odd", ["text"], {"number": "No. 1"})
    folder = ReportFolder(spark, out)
    folder.write(report, df, MONDAY)
    assert_same_table(folder.read(report, df.schema, MONDAY), df)
    assert [row[0] for row in read_report_rows(f"{out}/{MONDAY}/odd")] == [
        "text",
        *sorted(set(texts) - {None}),
        "",
    ]
    assert collect_sorted_rows(folder.row_count(report, MONDAY)) == [(len(texts),)]


def test_empty_report_supersedes_previous_revision_without_deleting_it(spark, out):
    report = ReportSpec("findings", ["id"], skip_empty=True)
    folder = ReportFolder(spark, out)
    folder.write(report, spark.range(3))
    folder.write(report, spark.range(0))
    assert collect_sorted_rows(folder.row_count(report)) == [(0,)]
    assert list(Path(out).glob("findings/rev=000001/part-*"))


def test_report_label_is_sanitized_against_path_traversal():
    assert (
        "/" not in ReportSpec.named_after("recon", "../../v5", order=[], titles={}).name
    )


def test_landing_schema_evolves_when_source_adds_a_column(spark, out):
    store = LandingStore(spark, out, "north")
    monday_df, tuesday_df = (
        create_feed_df(spark, CUSTODIAN_CLIENTS, [(day, "C", "H")])
        for day in (MONDAY, TUESDAY)
    )
    for snapshot_df in (monday_df, tuesday_df.withColumn("Tier No.", F.lit("01"))):
        store.land({"custodian_clients": snapshot_df})
    assert collect_sorted_rows(store.table("custodian_clients").read()) == [
        (MONDAY, "C", "H", None),
        (TUESDAY, "C", "H", "01"),
    ]
    assert store.inventory().count() == 2


def test_small_batch_writes_only_its_keys_and_revisions_are_compacted_in_tiers(
    spark, out
):
    def open_table():
        return MergedTable(
            spark,
            out,
            "id bigint, n bigint",
            lambda df: df.groupBy("id").agg(sum_expr),
            fan_in=2,
        )

    sum_expr, rows_written = F.sum("n").alias("n"), []
    for batch_id, num_keys in enumerate([100, 1, 1, 1, 1, 1, 1]):
        for _ in range(2):
            open_table().add(spark.range(num_keys).withColumn("n", F.lit(1)), batch_id)
        rows_written.append(spark.read.parquet(open_table().latest().path).count())
    assert rows_written == [100, 100, 1, 100, 1, 1, 1]
    assert collect_sorted_rows(open_table().read()) == [
        (0, 7),
        *[(key, 1) for key in range(1, 100)],
    ]
    assert [Path(folder).name for folder in open_table().superseded()] == [
        f"rev=00000{revision}" for revision in (1, 2, 3, 5)
    ]


def test_commit_does_not_list_earlier_revisions(spark, out, monkeypatch):
    table = AppendTable(spark, out, "id bigint, part int", "part")
    glob_patterns = []
    original_glob = files.glob
    table.append(spark.range(1).withColumn("part", F.lit(0)), 0)
    monkeypatch.setattr(
        files,
        "glob",
        lambda session, pattern: glob_patterns.append(pattern)
        or original_glob(session, pattern),
    )
    for batch_id in (1, 2):
        table.append(
            spark.range(batch_id, batch_id + 1).withColumn("part", F.lit(1)), batch_id
        )
        assert collect_sorted_rows(table.read_at(batch_id)) == [(batch_id, 1)]
    assert collect_sorted_rows(table.read([1])) == [(1, 1), (2, 1)]
    assert not any(
        "rev=*" in pattern or "rev=000001" in pattern for pattern in glob_patterns
    )
