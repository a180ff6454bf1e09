"""Tests for position reconciliation and its reports, using hand-computed expected results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_table,
    create_feed_df,
    read_report_rows,
    collect_sorted_rows,
    write_feeds,
)
from tieout import FeedError, Profile, ReconRules
from tieout.operators import positions
from tieout.plans import audits, daily, history, overnight, summaries, triage
from tieout.settings import CsvLocation
from tieout.sources.schemas import BOOK_POSITIONS, CUSTODIAN_LOTS, CUSTODIAN_SECURITIES

YESTERDAY = date(2025, 3, 21)
TODAY = date(2025, 3, 24)

# Maps each account to its security type, book position (units, price, value), custodian lots, and the
# expected (category, units diff, value diff, price reconciled, is break) of each output row.
CASES = {
    "units just inside": (
        "eq",
        (100.09, 10, 1000),
        [(100, 10, 1000)],
        [("Marketable", 0.09, 0, True, False)],
    ),
    "units rounded outside": (
        "eq",
        (100.096, 10, 1000),
        [(100, 10, 1000)],
        [("Marketable", 0.1, 0, True, True)],
    ),
    "value at tolerance": (
        "eq",
        (100, 10, 1010),
        [(100, 10, 1000)],
        [("Marketable", 0, 10, True, True)],
    ),
    "value rounded inside": (
        "eq",
        (1, 10, 9.995),
        [(1, 10, 0)],
        [("Marketable", 0, 9.99, True, False)],
    ),
    "price alone": (
        "eq",
        (100, 10.05, 1000),
        [(100, 10, 1000)],
        [("Marketable", 0, 0, False, False)],
    ),
    "private equity": (
        "pe",
        (5, 200, 1000),
        [(8, 125, 1000)],
        [("True PE", None, 0, True, False)],
    ),
    "worthless fund": ("hf", (5, 0, 0), [(8, 0, 0)], []),
    "book only": (
        "unlisted",
        (100, 10, 1000),
        [],
        [("Marketable", 100, 1000, False, True)],
    ),
    "two lots": (
        "eq",
        (100, 10, 1000),
        [(60, 10, 600), (40, 10, 400)],
        [("Marketable", 0, 0, True, False)],
    ),
    "two prices": (
        "eq",
        (100, 10, 1000),
        [(60, 10, 600), (40, 11, 440)],
        [("Marketable", 40, 400, True, True), ("Marketable", 60, 560, False, True)],
    ),
    "cash": ("USD", (500, 1, None), [(500, 1, 500)], [("Cashlike", 0, 0, True, False)]),
}


def book(account, security, units, price=1, mv=None, day=TODAY):
    return day, day, account, security, 1, units, price, mv, "f"


def lot(account, security, units, price=1, mv=None, day=TODAY):
    return day, day, account, security, units, price, mv


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("cases"),
        book_positions=[
            book(name, security, *position)
            for name, (security, position, _, _) in CASES.items()
        ],
        custodian_lots=[
            lot(name, security.replace("USD", "CASH-ID"), *lot_values)
            for name, (security, _, lots, _) in CASES.items()
            for lot_values in lots
        ],
        custodian_securities=[
            (TODAY, code, code, code, code) for code in ("eq", "pe", "hf")
        ],
    )


@pytest.fixture(scope="module")
def two_days_dir(tmp_path_factory):
    """Write feeds with breaks in a and b yesterday, and in b and cash today. ACC2 has no breaks and no custodian."""
    breaks_by_day = {YESTERDAY: ("a", "b"), TODAY: ("b", "USD")}
    holdings = [
        (day, security) for day in breaks_by_day for security in ("a", "b", "USD")
    ]
    load_metadata = {"load_date": TODAY, "load_file": "transactions.csv"}
    return write_feeds(
        tmp_path_factory.mktemp("two-days"),
        book_positions=[
            book("ACC1", security, 6 if security in breaks_by_day[day] else 5, day=day)
            for day, security in holdings
        ]
        + [book("ACC2", "fund", 1, mv=70)],
        custodian_lots=[
            lot("ACC1", security.replace("USD", "CASH-ID"), 5, day=day)
            for day, security in holdings
        ]
        + [lot("ACC2", "fund", 2, mv=70)],
        custodian_securities=[(TODAY, "fund", "Fund", "F", "hf")],
        custodian_accounts=[
            (YESTERDAY, "ACC1", "First", "North", "C1"),
            (YESTERDAY, "ACC2", "Second", None, "C1"),
        ],
        custodian_clients=[(YESTERDAY, "C1", "H0"), (TODAY, "C1", "H1")],
        custodian_transactions=[
            (TODAY, "T1", "ACC1", "CASH-ID"),
            (TODAY, "T4", "ACC1", "b"),
            (YESTERDAY, "T0"),
        ],
        book_transactions=[
            {
                **load_metadata,
                "transaction_id": 0,
                "origin_id": "T0-1",
                "load_date": YESTERDAY,
            },
            {**load_metadata, "transaction_id": 1, "origin_id": "T1-1"},
            {**load_metadata, "transaction_id": 2, "origin_id": "T2-1"},
            {
                **load_metadata,
                "transaction_id": 3,
                "origin_id": "T3-1",
                "custodian_account_id": "x-benchmark",
            },
        ],
    )


def test_tolerances_categories_and_lots(spark, cases_dir):
    recon_df = daily.reconcile_positions(spark, cases_dir).withColumn(
        "is_break", positions.is_break()
    )
    actual = collect_sorted_rows(
        recon_df,
        "account_id",
        "category",
        "units_diff",
        "mv_diff",
        "price_reconciled",
        "is_break",
    )
    assert actual == sorted(
        (name, *row) for name, (*_, expected) in CASES.items() for row in expected
    )


def test_rules_override_tolerances_and_cash_id(spark, cases_dir):
    rules = ReconRules(units_tolerance=200, mv_tolerance=2000, cash_id="OTHER")
    assert collect_sorted_rows(
        daily.position_breaks(spark, cases_dir, rules=rules), "security_id"
    ) == [("CASH-ID",), ("USD",)]


def test_missing_custodian_snapshot_raises_feed_error(spark, cases_dir):
    with pytest.raises(FeedError, match="no lots for 2025-03-21"):
        daily.reconcile_positions(spark, cases_dir, day=YESTERDAY)


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(10**12), 10**12), min_size=1, max_size=5), min_size=1
    ),
    st.integers(1, 7),
)
def test_book_equal_to_lot_sum_reconciles_regardless_of_partitioning(
    spark, holdings, num_partitions
):
    def make_position(row_factory, account, micro_units):
        return row_factory(str(account), "S", micro_units / 1e6, mv=micro_units / 1e4)

    book_rows = [
        make_position(book, account, sum(lots)) for account, lots in enumerate(holdings)
    ]
    lot_rows = [
        make_position(lot, account, units)
        for account, lots in enumerate(holdings)
        for units in lots
    ]
    recon_df = positions.reconcile(
        create_feed_df(spark, BOOK_POSITIONS, book_rows),
        create_feed_df(spark, CUSTODIAN_LOTS, lot_rows).repartition(num_partitions),
        create_feed_df(spark, CUSTODIAN_SECURITIES, []),
    )
    diff_df = recon_df.selectExpr(
        "units_book - units_custodian", "mv_book - mv_custodian"
    )
    assert collect_sorted_rows(diff_df) == [(0, 0) for lots in holdings if sum(lots)]


def test_break_report_has_dated_path_display_headers_and_sorted_rows(
    spark, cases_dir, out
):
    daily.position_breaks(spark, cases_dir, output_dir=out)
    header, *rows = read_report_rows(f"{out}/{TODAY}/breaks_only")
    assert (
        header[:3] == ["Date", "Account ID", "Security ID"]
        and header[9] == "Units - Diff"
    )
    assert [(row[1], row[9]) for row in rows] == [
        ("book only", "100.0"),
        ("two prices", "40.0"),
        ("two prices", "60.0"),
        ("units rounded outside", "0.1"),
        ("value at tolerance", "0.0"),
    ]


@pytest.mark.parametrize(
    "listed_units, expected", [(5, [("USD", 5)]), (6, [("USD", 5), ("USD", 6)])]
)
def test_cash_under_both_ids_is_deduplicated_only_if_equal(
    spark, listed_units, expected
):
    lots_df = create_feed_df(
        spark,
        CUSTODIAN_LOTS,
        [lot("A", "CASH-ID", 2), lot("A", "CASH-ID", 3), lot("A", "USD", listed_units)],
    )
    assert (
        collect_sorted_rows(positions.consolidate_lots(lots_df), "security_id", "units")
        == expected
    )


def test_delta_reports_new_and_fixed_breaks_and_reuses_saved_reports(
    spark, two_days_dir, out
):
    yesterday_df = daily.break_delta(spark, two_days_dir, day=YESTERDAY, output_dir=out)
    assert collect_sorted_rows(yesterday_df, "movement", "security_id") == [
        ("new", "a"),
        ("new", "b"),
    ]
    assert len(read_report_rows(f"{out}/{YESTERDAY}/fixed_breaks")) == 1

    today_df = daily.break_delta(spark, two_days_dir, output_dir=out)
    actual = collect_sorted_rows(today_df, "movement", "security_id", "position_date")
    assert actual == [("fixed", "a", YESTERDAY), ("new", "USD", TODAY)]
    assert len(list(Path(out).glob(f"{YESTERDAY}/breaks_only/rev=*"))) == 1


def test_drill_down_matches_cash_by_custodian_id(spark, two_days_dir):
    actual = collect_sorted_rows(
        daily.new_break_transactions(spark, two_days_dir), "transaction_guid", "source"
    )
    assert actual == [("T1", "20250324")]


def test_history_matrix_keeps_column_for_day_without_matching_lots(
    spark, tmp_path, out
):
    data_dir = write_feeds(
        tmp_path,
        custodian_lots=[lot("A", "CASH-ID", 2), lot("B", "other", 1, day=YESTERDAY)],
    )
    daily.break_history_matrix(spark, data_dir, output_dir=out)
    header = ["Account ID", "Security ID", "20250321", "20250324"]
    assert read_report_rows(f"{out}/{TODAY}/units_history") == [
        header,
        ["A", "USD", "0.0", "2.0"],
    ]
    assert read_report_rows(f"{out}/{TODAY}/mv_history") == [header]


def test_summary_zero_fills_missing_account_categories(spark, two_days_dir):
    summary_df = summaries.summarize_breaks(spark, two_days_dir)
    assert collect_sorted_rows(
        summary_df, "account_id", "category", "positions", "any_breaks"
    ) == [
        ("ACC1", "Cashlike", 1, 1),
        ("ACC1", "Marketable", 2, 1),
        ("ACC1", "Non-marketable", 0, 0),
        ("ACC2", "Cashlike", 0, 0),
        ("ACC2", "Marketable", 0, 0),
        ("ACC2", "Non-marketable", 1, 0),
    ]


def test_household_rollup_includes_account_without_custodian(spark, two_days_dir, out):
    summaries.break_rollups(spark, two_days_dir, metrics=["units"], output_dir=out)
    assert [row[0] for row in read_report_rows(f"{out}/{TODAY}/by_account")] == [
        "Account ID",
        "ACC1",
    ]
    assert read_report_rows(f"{out}/{TODAY}/by_household") == [
        ["Household ID", "Positions", "Units Breaks", "Any Breaks"],
        ["H1", "4", "2", "2"],
    ]


def test_external_recon_results_are_summarized_and_reevaluated(
    spark, two_days_dir, tmp_path, out
):
    flag_columns = "units_reconciled,price_reconciled,mv_clean_reconciled"
    recon_csv = f"account,instrument,{flag_columns},book_mv_clean,custodian_mv_clean\n"
    recon_csv += "ACC1,fund,True,True,False,49.99,\nACC1,a,True,False,True,100,50\n"
    for name in ("recon.csv", "recon_archive.csv"):
        (tmp_path / name).write_text(recon_csv)
    profile = Profile(
        two_days_dir,
        csv={"external_recon": CsvLocation(f"{tmp_path}/*.csv", exclude=["archive"])},
    )
    summaries.summarize_external_recon(spark, profile, output_dir=out)
    assert [row[5] for row in read_report_rows(f"{out}/by_category")] == [
        "Security Type",
        "Marketable",
        "Non-marketable",
    ]
    assert read_report_rows(f"{out}/by_household")[1:] == [
        ["H1", "2", "0", "1", "1", "2"]
    ]
    assert read_report_rows(f"{out}/what_if")[1:] == [["H1", "2", "0", "1", "1", "1"]]


def test_stock_splits_and_misspellings_are_distinguished_from_other_breaks(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        book_positions=[book(account, "SPLIT", 10, price=30) for account in "ABC"]
        + [book("A", "S", 5, mv=50)],
        custodian_lots=[
            lot(account, "SPLIT", units, price=10)
            for account, units in zip("ABC", (30, 30, 20))
        ]
        + [lot("A", "S", 2, mv=20), lot("A ", "s", 3, mv=30)],
    )
    assert collect_sorted_rows(triage.suspected_splits(spark, data_dir)) == [
        ("SPLIT", 3, 2, 20)
    ]
    assert collect_sorted_rows(triage.misspelt_holdings(spark, data_dir)) == [
        ("a", "s", 2, 0, 0, True)
    ]


def test_misspelling_clears_only_if_corrected_feeds_have_no_break(spark, tmp_path):
    def write_test_feeds(spelling):
        book_rows = [book(account, "S", 5, mv=50) for account in ("prices", "old")] + [
            book("short", "S", -5, mv=-50)
        ]
        lot_rows = [
            lot("prices", "S", 2, price=10, mv=20),
            lot("prices", spelling, 3, price=11, mv=30),
        ]
        lot_rows += [
            (TODAY, YESTERDAY, "old", spelling, 5, 1, 50),
            lot("short", spelling, -5, mv=-50),
        ]
        return write_feeds(
            tmp_path / f"spelt {spelling}.",
            book_positions=book_rows,
            custodian_lots=lot_rows,
        )

    actual = collect_sorted_rows(
        triage.misspelt_holdings(spark, write_test_feeds("s ")),
        "account_id",
        "units_gap",
        "mv_gap",
        "would_clear",
    )
    assert actual == [
        ("old", 0, 0, False),
        ("prices", 0, 0, False),
        ("short", 0, 0, True),
    ]
    remaining_breaks_df = (
        daily.position_breaks(spark, write_test_feeds("S"))
        .select("account_id")
        .distinct()
    )
    assert collect_sorted_rows(remaining_breaks_df) == [("old",), ("prices",)]


def test_short_position_is_not_masked_by_zero_filled_unmatched_row(spark, tmp_path):
    lot_rows = [(TODAY, YESTERDAY, "A", "S", -1, 1, -10), lot("A", "s", -4, mv=-40)]
    data_dir = write_feeds(
        tmp_path, book_positions=[book("A", "S", -5, mv=-50)], custodian_lots=lot_rows
    )
    assert collect_sorted_rows(triage.misspelt_holdings(spark, data_dir)) == [
        ("a", "s", 2, 0, 0, False)
    ]


def test_drill_down_reads_new_breaks_from_saved_reports(
    spark, two_days_dir, out, monkeypatch
):
    expected_df = daily.new_break_positions(spark, two_days_dir)
    daily.break_delta(spark, two_days_dir, output_dir=out)
    monkeypatch.setattr(positions, "reconcile", None)
    assert_same_table(
        daily.new_break_positions(spark, two_days_dir, output_dir=out), expected_df
    )


def test_saved_results_are_recomputed_when_rules_change(spark, tmp_path, out):
    data_dir = write_feeds(
        tmp_path,
        book_positions=[book("A", "S", 1, mv=120)],
        custodian_lots=[lot("A", "S", 1, mv=100)],
    )
    for tolerance, expected_breaks in ((10, 1), (50, 0)):
        profile = Profile(data_dir, out, ReconRules(mv_tolerance=tolerance))
        assert (
            history.break_episodes(spark, profile, rules=profile.rules).count()
            == expected_breaks
        )
        assert (
            daily.break_delta(
                spark, profile, rules=profile.rules, output_dir=out
            ).count()
            == expected_breaks
        )
        overnight.NightlyRun(spark, profile).run([summaries.BY_CATEGORY_REPORT])
        assert read_report_rows(f"{out}/{TODAY}/by_category")[1][-1] == str(
            expected_breaks
        )
    with pytest.raises(FeedError, match=f"{TODAY} were judged under other rules"):
        history.reconcile_backfill(
            spark, write_feeds(tmp_path / "emptied"), output_dir=out
        )


def test_external_summary_counts_holding_once_and_supports_custom_metrics(
    spark, tmp_path
):
    (tmp_path / "recon.csv").write_text(
        "account,instrument,units_reconciled,price_reconciled,mv_clean_reconciled,mv_dirty_reconciled,"
        "book_mv_clean,custodian_mv_clean\nA,S,true,true,true,False,1,1\n"
    )
    data_dir = write_feeds(
        tmp_path / "feeds",
        custodian_securities=[
            (TODAY, "S", name, None, "eq") for name in ("Share", "Share", "Renamed")
        ],
        custodian_accounts=[(TODAY, "A", "Name", "North", "C")],
        custodian_clients=[(TODAY, "C", "H")],
    )
    profile = Profile(
        data_dir, csv={"external_recon": CsvLocation(f"{tmp_path}/recon.csv")}
    )
    rollups_df = summaries.summarize_external_recon(
        spark, profile, metrics=["mv_clean", "mv_dirty"]
    )
    assert (
        collect_sorted_rows(
            rollups_df, "positions", "mv_clean_breaks", "mv_dirty_breaks", "any_breaks"
        )
        == [(1, 0, 1, 0)] * 3
    )


def test_disagreements_are_reported_when_only_one_system_flags_a_break(spark, tmp_path):
    external_rows = [
        ("full.csv", "A", "S", True, True, None),
        ("full.csv", "A", "S", None, False, None),
    ]
    external_rows += [
        ("full.csv", "A", "T", True, True, False),
        ("archive/full.csv", "A", "S", False, True, False),
    ]
    data_dir = write_feeds(
        tmp_path,
        book_positions=[book("A", "S", 2, mv=200)],
        custodian_lots=[lot("A", "S", 1, mv=100)],
        external_recon=[
            *external_rows,
            ("later.csv", "A", "S", False),
            ("full.csv", None, "S", False),
        ],
    )
    assert collect_sorted_rows(
        summaries.disputed_verdicts(spark, data_dir).drop("account_id")
    ) == [
        ("S", "mv", "broken", "unjudged"),
        ("S", "price", "reconciled", "broken"),
        ("S", "units", "broken", "reconciled"),
        ("T", "mv", "absent", "broken"),
    ]


def test_audit_writes_only_days_with_findings(spark, two_days_dir, out):
    assert audits.audit_loaded_transactions(
        spark, two_days_dir, day=YESTERDAY, output_dir=out
    ).isEmpty()
    assert not Path(out).exists()
    actual = collect_sorted_rows(
        audits.audit_loaded_transactions(spark, two_days_dir, output_dir=out),
        "transaction_guid",
    )
    assert actual == [("T2",)]
    assert [folder.name for folder in Path(out).glob("load_audit/*/day=*")] == [
        f"day={TODAY}"
    ]


def test_offsetting_breaks_are_matched_across_bucket_boundaries(spark, tmp_path):
    unit_diffs = {
        "over": 5.0,
        "equal": -5.0,
        "just below": -4.91,
        "just above": -5.09,
        "too far": -5.1,
        "far": -7.0,
    }
    data_dir = write_feeds(
        tmp_path,
        book_positions=[
            book(account, "S", 100 + diff) for account, diff in unit_diffs.items()
        ],
        custodian_lots=[lot(account, "S", 100) for account in unit_diffs],
        custodian_accounts=[
            (TODAY, account, None, None, "C") for account in unit_diffs
        ],
        custodian_clients=[(TODAY, "C", "H")],
    )
    actual = collect_sorted_rows(
        triage.offsetting_breaks(spark, data_dir), "under_account"
    )
    assert actual == [("equal",), ("just above",), ("just below",)]


def test_backfill_skips_completed_days_and_overwrites_only_reprocessed_days(
    spark, two_days_dir, tmp_path, out
):
    history_df = history.reconcile_backfill(
        spark, two_days_dir, days_per_commit=1, output_dir=out
    )
    zero_units_dir = write_feeds(
        tmp_path,
        custodian_lots=[lot("A", "S", 0, day=day) for day in (YESTERDAY, TODAY)],
    )
    assert_same_table(
        history.reconcile_backfill(spark, zero_units_dir, output_dir=out), history_df
    )
    reprocessed_df = history.reconcile_backfill(
        spark, zero_units_dir, redo=[TODAY], output_dir=out
    )
    assert_same_table(
        reprocessed_df, history_df.where(history_df.snapshot_date == YESTERDAY)
    )


def test_history_jobs_share_stored_history_when_given_a_profile(
    spark, two_days_dir, out
):
    profile = Profile(two_days_dir, out)
    assert collect_sorted_rows(history.break_trend(spark, profile)) == [
        (YESTERDAY, 3, 2, 2, 0, 0),
        (TODAY, 4, 2, 1, 1, 1),
    ]
    assert collect_sorted_rows(history.break_aging(spark, profile)) == [
        ("North", 1, 1, 1, TODAY),
        ("North", 2, 1, 1, YESTERDAY),
    ]
    assert len(list(Path(out).glob("recon_history/rev=*"))) == 1


def test_restarted_nightly_run_keeps_completed_reports_and_rewrites_partial_report(
    spark, two_days_dir, tmp_path, out
):
    profile = Profile(two_days_dir, out)
    overnight.NightlyRun(spark, profile).run(overnight.RECON_REPORTS)
    # Simulate the partial output left by a run that crashed mid-write.
    partial_revision_dir = Path(f"{out}/{TODAY}/by_client/rev=000001")
    partial_revision_dir.mkdir(parents=True)
    (partial_revision_dir / "part-00000.csv").write_text("Client ID\nC1\nC2\nC")

    assert dict(
        collect_sorted_rows(
            overnight.overnight_run(spark, profile), "report", "row_count"
        )
    ) == {
        "full_recon": 4,
        "breaks_only": 2,
        "new_breaks": 1,
        "fixed_breaks": 1,
        "load_audit": 1,
        "by_category": 6,
        "by_account": 1,
        "by_client": 1,
        "by_household": 1,
        "what_if": 1,
    }
    assert [path.parent.name for path in Path(out).glob("*/*/rev=000002")] == [
        "by_client"
    ]

    corrected_profile = Profile(
        write_feeds(tmp_path / "corrected", custodian_lots=[lot("ACC1", "a", 0)]), out
    )
    rerun_df = overnight.overnight_run(spark, corrected_profile, redo=True)
    assert collect_sorted_rows(
        rerun_df.where("row_count > 0"), "report", "row_count"
    ) == [("fixed_breaks", 2)]


def test_nightly_run_writes_nothing_if_any_feed_is_missing_a_column(
    spark, tmp_path, out
):
    data_dir = write_feeds(tmp_path / "feeds", custodian_lots=[lot("A", "S", 1)])
    clients_path = f"{data_dir}/custodian_clients.parquet"
    pq.write_table(
        pq.read_table(clients_path).drop_columns("household_id"), clients_path
    )
    with pytest.raises(
        FeedError, match="custodian_clients lacks the columns household_id"
    ):
        overnight.overnight_run(spark, Profile(data_dir, out))
    assert not Path(out).exists()
