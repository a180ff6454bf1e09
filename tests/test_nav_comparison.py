"""Tests for comparing NAV histories stored as one CSV file per entity."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    read_report_rows,
    collect_sorted_rows,
    get_sample_dir,
    write_feeds,
)
from tieout import FeedError, Profile
from tieout.operators import nav_comparison as operators
from tieout.operators.nav_history import clean_nav
from tieout.plans import nav_checks, nav_comparison
from tieout.settings import CsvLocation
from tieout.sources.feeds import FeedReader
from tieout.sources.schemas import NAV_HISTORY

HEADER = "Date,Account ID,Gain,Total Return,Net Deposits,Net Additions,Fees,Expenses,Market Value EoP"
REORDERED_HEADER = 'Account ID,"Total Return",Gain,Date,Net Deposits,Net Additions,Fees,Expenses,Market Value EoP,Note'

# The malformed files are synthetic test data.
FILES = {
    "production/accounts/007.csv": [
        HEADER,
        "2020-12-31,007,50,0",
        "2024-01-31,007,100,0",
        "2024-02-29,007,100,0",
        "2024-03-31,007,100,0.050",
        "2024-04-30,007,100,0",
        "2024-05-31,007,100,0",
    ],
    "staging/accounts/007.csv": [
        REORDERED_HEADER,
        "007,0,101,2024-01-31",
        "007,0,98.5,2024-02-29",
        "007,0.051,100,2024-03-31",
        "007,0,100.004,2024-05-31",
    ],
    "production/accounts/lonely %+1.csv": [HEADER, "2024-01-31,lonely,5,0"],
    "production/accounts/emptied.csv": [HEADER, "2024-01-31,emptied,5,0"],
    "staging/accounts/emptied.csv": [HEADER],
    "production/accounts/narrow.csv": [HEADER, "2024-01-31,narrow,0,0"],
    "staging/accounts/narrow.csv": ["Date,Account ID", "2024-01-31,narrow"],
    "production/accounts/concatenated_accounts.csv": [HEADER, "2024-01-31,007,100,0"],
}


def write_files(root: Path, files: dict[str, list[str]]) -> Profile:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return Profile(str(root), csv={NAV_HISTORY.name: CsvLocation(str(root))})


@pytest.fixture(scope="module")
def profile(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("concatenated histories"), FILES)


def test_environment_breaks_flag_diffs_above_one_and_skip_invalid_file_pairs(
    spark, profile, out
):
    breaks_df = nav_comparison.environment_breaks(spark, profile, output_dir=out)
    assert collect_sorted_rows(breaks_df, "entity_key", "nav_date", "gain_diff") == [
        ("007", date(2024, 2, 29), 1.5),
        ("007", date(2024, 4, 30), 100),
        ("emptied", date(2024, 1, 31), 5),
    ]
    header, *rows = read_report_rows(f"{out}/filtered_recon_accounts")
    assert header[:5] == [
        "Account ID",
        "Date",
        *[
            f"1 - Net Deposits_{suffix}"
            for suffix in ("production", "staging", "recon")
        ],
    ]
    assert [row[:2] for row in rows] == [
        ["007", "2024-02-29"],
        ["007", "2024-04-30"],
        ["emptied", "2024-01-31"],
    ]
    skipped_df = spark.read.parquet(f"{out}/skipped_nav_files")
    actual = collect_sorted_rows(skipped_df, "file_name", "reason")
    assert actual == [
        ("lonely %+1.csv", "no_target"),
        ("narrow.csv", "bad_target_header"),
    ]


def test_version_breaks_use_one_cent_threshold_and_include_unmatched_rows(
    spark, profile, out
):
    breaks_df = nav_comparison.version_breaks(
        spark, profile, base_version="v5.0", target_version="v5.1", output_dir=out
    )
    assert collect_sorted_rows(breaks_df, "entity_key", "nav_date", "gain_diff") == [
        ("007", date(2020, 12, 31), -50),
        ("007", date(2024, 1, 31), 1),
        ("007", date(2024, 2, 29), -1.5),
        ("007", date(2024, 3, 31), 0),
        ("007", date(2024, 4, 30), -100),
        ("emptied", date(2024, 1, 31), -5),
        ("lonely", date(2024, 1, 31), -5),
    ]
    (header,) = read_report_rows(f"{out}/filtered_reconciliation_v5.0_v5.1_clients")
    assert header[:4] == [
        "Client ID",
        "Date",
        "Net Deposits - v5.0",
        "Net Deposits - v5.1",
    ]


def test_unreadable_file_is_skipped_in_comparison_but_fails_combine_nav_files(
    spark, tmp_path
):
    files = {
        "production/accounts/A.csv": [HEADER, "2024-01-31,A,1"],
        "staging/accounts/A.csv": [HEADER, "2024-01-31,A,n/a"],
    }
    profile = write_files(tmp_path, files)
    actual = collect_sorted_rows(nav_comparison.skipped_nav_files(spark, profile))
    assert actual == [("accounts", "A.csv", "unreadable_target", 1, 1)]
    with pytest.raises(Exception, match="Unreadable value in .*staging/accounts/A.csv"):
        nav_checks.combine_nav_files(spark, str(tmp_path))
    combined_df = nav_checks.combine_nav_files(
        spark, str(tmp_path), exclude=["staging/"]
    )
    assert collect_sorted_rows(
        combined_df, "environment", "entity_key", "gain", "fees"
    ) == [("production", "A", 1, None)]


def test_profile_can_add_a_measure_to_the_version_comparison(spark, tmp_path):
    files = {
        f"{environment}/clients/1.csv": [
            "Date,Entity ID,Accrued Income",
            f"2024-01-31,1,{income}",
        ]
        for environment, income in {"production": 5, "staging": 7}.items()
    }
    write_files(tmp_path, files)
    profile = Profile(
        "",
        csv={
            NAV_HISTORY.name: CsvLocation(
                str(tmp_path), titles={"income": "Accrued Income"}
            )
        },
    )
    assert collect_sorted_rows(
        nav_comparison.version_breaks(spark, profile), "entity_key", "income_diff"
    ) == [("1", 2)]


def test_compares_all_numeric_columns_in_base_files(spark, tmp_path):
    files = {
        "production/clients/1.csv": [
            "Date,Client ID,Income,Note,Tax No. 2",
            "2024-01-31,1,5,text,3",
        ],
        "staging/clients/1.csv": ["Date,Client ID,Added,Income", "2024-01-31,1,9,700"],
    }
    breaks_df = nav_comparison.version_breaks(spark, write_files(tmp_path, files))
    assert operators.get_compared_measures(breaks_df)[7:] == ["income", "tax_no._2"]
    assert collect_sorted_rows(breaks_df, "income_diff", "`tax_no._2_diff`") == [
        (695, -3)
    ]


def test_comparison_run_writes_all_reports_for_requested_level_only(
    spark, profile, out
):
    summary_df = nav_comparison.nav_comparison_run(
        spark, profile, level="accounts", output_dir=out
    )
    assert collect_sorted_rows(summary_df, "report", "row_count", "entities") == [
        ("environment_breaks", 3, 2),
        ("environment_counts", 2, 2),
        ("environment_full", 6, 2),
        ("skipped_files", 2, None),
        ("version_breaks", 7, 3),
        ("version_full", 9, 4),
    ]
    assert [
        report_dir.name.rpartition("_")[2] for report_dir in Path(out).iterdir()
    ] == ["accounts"] * 6
    assert nav_comparison.compare_environments(
        spark, profile, level="clients"
    ).isEmpty()


def test_invalid_rows_are_quarantined_with_rejection_reason(spark, tmp_path, out):
    def make_row(key, day, deposits):
        return (
            "production",
            "accounts",
            "file.csv",
            HEADER,
            key,
            day and date(2024, 1, day),
            deposits,
        )

    rows = [
        make_row("A", 1, 5),
        make_row("A", 1, 5),
        make_row("A", 2, 5),
        make_row("A", 2, None),
        make_row(None, 1, 5),
        make_row("A", None, 5),
    ]
    clean_df = nav_checks.clean_nav_history(
        spark, write_feeds(tmp_path / "feeds", nav_history=rows), output_dir=out
    )
    assert collect_sorted_rows(clean_df, "nav_date", "net_deposits") == [
        (date(2024, 1, 1), 5)
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(f"{out}/rejected_nav"), "reason"
        )
    ]
    assert reasons == ["conflicting", "conflicting", "no_entity_key", "no_nav_date"]


def test_empty_target_raises_feed_error(spark):
    with pytest.raises(FeedError, match="target has no NAV rows"):
        nav_comparison.compare_versions(
            spark, get_sample_dir("sf0.001"), target="nowhere"
        )


def test_measures_come_from_base_schema_and_identical_inputs_have_no_breaks(spark):
    clean_df = clean_nav(
        FeedReader(spark, get_sample_dir("sf0.001")).read(NAV_HISTORY)
    ).where("environment = 'production'")
    assert operators.version_breaks(
        operators.compare_versions(clean_df, clean_df)
    ).isEmpty()
    comparison_df = operators.compare_versions(
        clean_df.withColumn("income", F.lit(1.0)), clean_df
    )
    assert collect_sorted_rows(
        comparison_df.select("income_diff", "income_reconciled").distinct()
    ) == [(-1, False)]


def test_environment_comparison_is_symmetric(spark):
    def compute_diffs(base, target):
        comparison_df = nav_comparison.compare_environments(
            spark, get_sample_dir("sf0.001"), base=base, target=target
        )
        return comparison_df.select(
            [
                column
                for column in comparison_df.columns
                if not column.endswith(("_base", "_target"))
            ]
        )

    assert_same_table(
        compute_diffs("production", "staging"), compute_diffs("staging", "production")
    )
