"""Tests for reading CSV, Parquet and database feeds. The malformed files are synthetic test data."""

import gzip
import uuid
from datetime import date

import pytest

from tests.odd_feeds import EdgeCaseFeedGenerator
from tests.support import (
    assert_same_table,
    create_feed_df,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
    spark_settings,
)
from tieout import FeedError, Profile
from tieout.plans import daily
from tieout.settings import CsvLocation
from tieout.sources.csv_files import write_csv, write_dated_folders
from tieout.sources.feeds import FeedReader
from tieout.sources.schemas import (
    BOOK_TRANSACTIONS,
    CUSTODIAN_CLIENTS,
    CUSTODIAN_LOTS,
    INSTRUMENTS,
)


def write_source_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )


def create_csv_feeds(spark, feed, path, **location_options):
    return FeedReader(
        spark, "", {feed.name: CsvLocation(str(path), **location_options)}
    )


def test_csv_round_trip_preserves_data(spark, tmp_path):
    original_df = create_feed_df(
        spark,
        BOOK_TRANSACTIONS,
        EdgeCaseFeedGenerator(seed=3).feeds()["book_transactions"],
    )
    write_csv(
        original_df.select(*reversed(original_df.columns)),
        str(tmp_path / "export"),
        compression="gzip",
    )
    actual_df = create_csv_feeds(spark, BOOK_TRANSACTIONS, tmp_path / "export").read(
        BOOK_TRANSACTIONS
    )
    assert_same_table(
        actual_df, BOOK_TRANSACTIONS.without_nan(original_df).replace("", None)
    )


def test_columns_are_mapped_by_each_days_header_and_earlier_days_are_skipped(
    spark, tmp_path
):
    root = tmp_path / "drops of 20240101"
    write_source_files(
        root,
        {
            "20250317/Client.csv.gz": "not,a,header",
            "20250318/Client.csv": "﻿ClientID,HouseholdID\r\n007,H1\r\n",
            "20250319/Client.csv.gz": "HouseholdID,Since,ClientID\nH2,01,007\n",
            "20250320/Account.csv": "AccountCode\nA\n",
        },
    )
    reader = create_csv_feeds(spark, CUSTODIAN_CLIENTS, root / "{date}/Client.csv*")
    latest_row = (date(2025, 3, 19), "007", "H2", "01")
    actual = collect_sorted_rows(reader.since(CUSTODIAN_CLIENTS, date(2025, 3, 18)))
    assert actual == [(date(2025, 3, 18), "007", "H1", None), latest_row]
    assert collect_sorted_rows(reader.latest(CUSTODIAN_CLIENTS)) == [latest_row]
    assert reader.read(CUSTODIAN_CLIENTS, [date(2025, 3, 20)]).isEmpty()
    with pytest.raises(
        FeedError, match="20250317.* lacks the columns client_id, household_id"
    ):
        reader.read(CUSTODIAN_CLIENTS)


def test_dated_folders_round_trip_and_are_never_overwritten(spark, tmp_path):
    clients_df = create_feed_df(
        spark,
        CUSTODIAN_CLIENTS,
        [(date(2025, 3, day), "007", None) for day in (17, 18, 18)],
    )
    path_template = f"{tmp_path}/{{date}}/clients"
    write_dated_folders(clients_df, path_template, "snapshot_date")
    with pytest.raises(FileExistsError, match="20250317/clients"):
        write_dated_folders(clients_df, path_template, "snapshot_date")
    assert_same_table(
        create_csv_feeds(spark, CUSTODIAN_CLIENTS, path_template).read(
            CUSTODIAN_CLIENTS
        ),
        clients_df,
    )


INSTRUMENT_FILES = {
    "a.csv": "InstrumentID,Name,Currency,UoM\nS,n,USD,1\n",
    "more/b [1] 100%.csv": 'Name,InstrumentID,UoM,Currency\n"two\nlines",T,100,CAD\n',
    "archive/a.csv": "not,a,header\n",
    "notes.txt": "not,a,header\n",
}


def test_files_are_filtered_by_relative_path_and_mapped_by_their_own_header(
    spark, tmp_path
):
    def read_instruments(**options):
        reader = create_csv_feeds(
            spark,
            INSTRUMENTS,
            tmp_path / "archive",
            include=[".csv"],
            exclude=["archive"],
            **options,
        )
        return collect_sorted_rows(reader.read(INSTRUMENTS))

    write_source_files(tmp_path / "archive", INSTRUMENT_FILES)
    # This file is not valid gzip, so reading it would fail.
    (tmp_path / "archive/archive/old.csv.gz").write_text("plain text")
    assert read_instruments() == [("S", "n", "USD", 1), ("T", "two\nlines", "CAD", 100)]
    assert read_instruments(first_only=True) == [("S", "n", "USD", 1)]


def test_large_file_is_split_into_partitions_unless_it_has_multiline_fields(
    spark, tmp_path
):
    header = "Date,AccountCode,SecurityID,Current,Price,MV_Local\n"
    rows = '2025-03-19,"A,""1",S,4,2,8\n' * 2000
    multiline_row = ',"two\nlines",S,1,1,1\n'
    write_source_files(
        tmp_path,
        {
            "20250319/lots.csv": header + rows,
            "20250320/lots.csv": header + rows + multiline_row,
        },
    )
    reader = create_csv_feeds(spark, CUSTODIAN_LOTS, tmp_path / "{date}/lots.csv")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        single_line_df, multiline_df = (
            reader.read(CUSTODIAN_LOTS, [date(2025, 3, day)]) for day in (19, 20)
        )
        assert (
            single_line_df.rdd.getNumPartitions(),
            len(single_line_df.collect()),
        ) == (6, 2000)
        assert (multiline_df.rdd.getNumPartitions(), len(multiline_df.collect())) == (
            1,
            2001,
        )


def test_load_date_and_file_name_are_derived_from_path(spark, tmp_path):
    write_source_files(
        tmp_path,
        {
            "run-20250319/transactions 1.csv": "Source,Custodian Account ID\nT-1,007\n",
            "run-20250319/fees.csv": "x\n1\n",
        },
    )
    missing_columns = [
        column
        for column in BOOK_TRANSACTIONS.columns
        if column not in ("origin_id", "custodian_account_id")
    ]
    reader = create_csv_feeds(
        spark,
        BOOK_TRANSACTIONS,
        tmp_path / "run-{date}/*transactions*",
        titles={"origin_id": "Source"},
        absent=missing_columns,
    )
    actual = collect_sorted_rows(
        reader.read(BOOK_TRANSACTIONS),
        "load_date",
        "load_file",
        "origin_id",
        "custodian_account_id",
        "amount",
    )
    assert actual == [(date(2025, 3, 19), "transactions 1.csv", "T-1", "007", None)]


def test_reconciliation_runs_directly_on_source_csv_files(spark, tmp_path):
    files = {
        "book_positions": "date,account,instrument,scale,units,price,mv,is_dead\n2025-03-19,007,S,1,5,2,10,f\n",
        "custodian_lots": "Date,AccountCode,SecurityID,Current,Price,MV_Local,Lot\n2025-03-19,007,S,4,2,8,a\n",
        "custodian_securities": "SecurityID,SecurityName,Symbol,SecurityTypeCode\nS,Share,SH,eq\n",
    }
    write_source_files(
        tmp_path, {f"20250319/{feed}.csv": text for feed, text in files.items()}
    )
    profile = Profile(
        "", csv={feed: CsvLocation(f"{tmp_path}/{{date}}/{feed}.csv") for feed in files}
    )
    actual = collect_sorted_rows(
        daily.position_breaks(spark, profile),
        "account_id",
        "security_name",
        "units_diff",
    )
    assert actual == [("007", "Share", 1)]


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FeedError, match="instruments was not found"):
        FeedReader(spark, str(tmp_path)).read(INSTRUMENTS)


def test_date_partitioned_feed_is_read_with_partition_pruning(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    FeedReader(spark, sample_dir).raw(CUSTODIAN_LOTS).write.partitionBy(
        "snapshot_date"
    ).parquet(f"{tmp_path}/custodian_lots.parquet")
    consolidated_df = daily.consolidate_lots(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(snapshot_date" in get_physical_plan(
        consolidated_df
    )
    assert_same_table(consolidated_df, daily.consolidate_lots(spark, sample_dir))
