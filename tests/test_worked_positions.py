"""Tests for position and master data jobs, with hand-calculated expected results."""

from datetime import date

from tieout.plans import daily, history, summaries, triage

NAN = float("nan")
EARLY = date(2025, 3, 18)
YESTERDAY = date(2025, 3, 19)
TODAY = date(2025, 3, 20)


def make_book_row(account, security, units, market_value, price=1, day=TODAY):
    return day, day, account, security, 1, units, price, market_value, "f"


def make_lot_row(account, security, units, market_value, price=1, day=TODAY):
    return day, day, account, security, units, price, market_value


def test_new_break_positions(run):
    lots = [
        make_lot_row("A", "CASH-ID", 5, 5, day=day)
        for day in (EARLY, YESTERDAY, TODAY, TODAY)
    ]
    lots += [make_lot_row("old", "S", 1, 1, day=day) for day in (YESTERDAY, TODAY)] + [
        make_lot_row(None, "S", NAN, 1, day=YESTERDAY)
    ]
    book_rows = [
        make_book_row("A", "USD", 5, 5, day=day) for day in (YESTERDAY, TODAY)
    ] + [make_book_row(None, "S", 1, 1)]
    assert run(
        daily.new_break_positions, custodian_lots=lots, book_positions=book_rows
    ) == [
        (YESTERDAY, "A", "CASH-ID", 5, 1, 5, "20250319"),
        (YESTERDAY, None, "S", None, 1, 1, "20250319"),
        *[(TODAY, "A", "CASH-ID", 5, 1, 5, "20250320")] * 2,
    ]


def test_custodian_daily_totals(run):
    lots = [
        make_lot_row("007", "S", 0.1, None),
        make_lot_row("007", "S", 0.2, NAN, price=9),
        make_lot_row("7", "CASH-ID", 1, 2, day=YESTERDAY),
    ]
    lots += [
        make_lot_row("007", "S", 1, 1, day=EARLY),
        make_lot_row("", "S", 1, 1),
        make_lot_row("007", None, 1, 1),
    ]
    actual = run(daily.custodian_daily_totals, custodian_lots=lots)
    assert actual == [
        (YESTERDAY, "7", "CASH-ID", 1, 1, 2),
        (TODAY, "007", "S", 2, 0.3, 0),
    ]


def test_very_large_position_is_reported_as_break_without_failing_jobs(run):
    feeds = {
        "book_positions": [make_book_row("A", "S", 1e30, 1e30)],
        "custodian_lots": [make_lot_row("B", "S", 1e30, 1e30)],
        "custodian_accounts": [(TODAY, account, "n", "North", "C") for account in "AB"],
        "custodian_clients": [(TODAY, "C", "H")],
    }
    assert [row[1] for row in run(daily.position_breaks, **feeds)] == ["A", "B"]
    assert run(triage.offsetting_breaks, **feeds) == [("H", "S", "A", "B", 1e30, -1e30)]
    assert run(triage.explain_unit_breaks, **feeds) == [
        ("A", "S", -1e30, 0, 0, False),
        ("B", "S", 1e30, 0, 0, False),
    ]


def test_build_hierarchy(run):
    accounts = [
        (TODAY, account, "n", "North", client)
        for account, client in [("A", "C"), ("B", "c"), ("D", None)]
    ]
    clients = [
        (YESTERDAY, "C", "H1"),
        (YESTERDAY, "C", "H2"),
        (YESTERDAY, None, "H3"),
        (EARLY, "c", "H4"),
    ]
    assert run(
        summaries.build_hierarchy,
        custodian_accounts=[*accounts, (EARLY, "E")],
        custodian_clients=clients,
    ) == [
        ("A", "n", "North", "C", "H1"),
        ("A", "n", "North", "C", "H2"),
        ("B", "n", "North", None, None),
        ("D", "n", "North", None, "H3"),
    ]


def test_hierarchy_changes(run):
    accounts = [
        (EARLY, "A", "n", "North", "C"),
        (TODAY, "A", "renamed", "South", "C"),
        (TODAY, "new", "n", "West"),
    ]
    clients = [
        (EARLY, "C", "H1"),
        (YESTERDAY, "C", "H1"),
        (YESTERDAY, "C", "H2"),
        (TODAY, "C", None),
    ]
    assert run(
        summaries.hierarchy_changes,
        custodian_accounts=accounts,
        custodian_clients=clients,
    ) == [
        ("accounts", "A", EARLY, TODAY, "custodian", "North", "South"),
        ("clients", "C", YESTERDAY, TODAY, "household", "H1", None),
    ]


def test_break_causes(run):
    book_rows = [
        make_book_row(account, "S", 10, 100)
        for account in ("date", "book", "split", "units", "price", "value", "fine")
    ]
    lots = [
        (TODAY, EARLY, "date", "S", 10, 1, 90),
        make_lot_row("custodian", "S", 1, 7),
        make_lot_row("units", "S", 11, 100, price=2),
    ]
    lots += [
        make_lot_row("split", "S", 4, 40),
        make_lot_row("split", "S", 6, 60, price=2),
        make_lot_row("price", "S", 10, 120, price=2),
    ]
    lots += [
        make_lot_row("value", "S", 10, 110),
        make_lot_row("fine", "S", 10, 109.99, price=2),
    ]
    assert run(
        triage.break_causes,
        book_positions=[*book_rows, make_book_row(None, "S", 1, 1)],
        custodian_lots=lots,
    ) == [
        ("book", "S", "book_only", 1, 100),
        ("custodian", "S", "custodian_only", 1, 7),
        ("date", "S", "date_mismatch", 2, 100),
        ("price", "S", "price", 1, 20),
        ("split", "S", "split_price", 2, 60),
        ("units", "S", "units", 1, 0),
        ("value", "S", "value", 1, 10),
    ]


def test_explain_unit_breaks(run):
    quantities = {
        "lost": "5.09",
        "near miss": "5.1",
        "doubled": "-5",
        "loaded": "5",
        "long": "1" + "0" * 18,
    }
    quantities["endless"] = "1" + "0" * 40
    origins = [
        ("doubled-1", "f"),
        ("doubled-1", "f"),
        ("loaded-1", "f"),
        ("loaded-2", "f"),
        ("lost-1", "t"),
    ]
    deposits = [
        (TODAY, account, account, "CASH-ID", "DEP", "20250320", quantity)
        for account, quantity in quantities.items()
    ]
    actual = run(
        triage.explain_unit_breaks,
        custodian_lots=[
            make_lot_row(account, "CASH-ID", 5, 5) for account in quantities
        ],
        custodian_transactions=deposits,
        book_transactions=[
            {"origin_id": origin_id, "is_cancelled": is_cancelled}
            for origin_id, is_cancelled in origins
        ],
    )
    assert actual == [
        ("doubled", "USD", 5, 5, 1, True),
        ("endless", "USD", 5, 1e40, 1, False),
        ("loaded", "USD", 5, 0, 0, False),
        ("long", "USD", 5, 1e18, 1, False),
        ("lost", "USD", 5, 5.09, 1, True),
        ("near miss", "USD", 5, 5.1, 1, False),
    ]


def test_household_break_exposure(run):
    rates = [
        (date(2020, 1, 1), 0.5),
        (YESTERDAY, NAN),
        (TODAY, 0),
        (date(2025, 3, 21), 4),
    ]
    lots = [
        make_lot_row("A", "euro", 1, 30),
        make_lot_row("A", "euro", 1, 20, price=2),
        make_lot_row("A", "?", 1, 9),
        make_lot_row("B", "usd", 1, 7),
    ]
    actual = run(
        triage.household_break_exposure,
        custodian_lots=lots,
        custodian_accounts=[(TODAY, "A", None, None, "C")],
        custodian_clients=[(TODAY, "C", household) for household in ("H2", "H1", None)],
        instruments=[("euro", None, "EUR"), ("usd", None, "USD")],
        fx_rates=[(day, "USD", "EUR", rate) for day, rate in rates],
    )
    assert actual == [("H1", 2, 1, 1, 60), (None, 1, 1, 0, 7)]


def test_top_breaks_per_custodian(run):
    lots = [make_lot_row("A", f"S{i:02d}", 1, 50) for i in range(21)] + [
        make_lot_row("a", "S", 1, 51),
        make_lot_row("lone", "S", 1, 3),
    ]
    accounts = [
        (TODAY, "A", None, "South"),
        (TODAY, "A", None, "North"),
        (TODAY, "a", None, "North"),
    ]
    assert run(
        triage.top_breaks_per_custodian,
        custodian_lots=lots,
        custodian_accounts=accounts,
    ) == [
        ("North", 1, "a", "S", 51),
        *[("North", i + 2, "A", f"S{i:02d}", 50) for i in range(19)],
        (None, 1, "lone", "S", 3),
    ]


def test_systemic_security_breaks(run):
    accounts_by_security = {
        "four of five": "ABCDE",
        "three of four": "ABCE",
        "two of two": "AB",
    }
    lots = [
        make_lot_row(account, security, 1, 100)
        for security, accounts in accounts_by_security.items()
        for account in accounts
    ]
    book_rows = [
        make_book_row("E", "four of five", 1, 100),
        make_book_row("E", "three of four", 1, 100),
        make_book_row("D", "four of five", 1, 50),
    ]
    actual = run(
        history.systemic_security_breaks, custodian_lots=lots, book_positions=book_rows
    )
    assert actual == [(TODAY, "four of five", 5, 4, 3, 3)]


def test_pivot_break_counts(run):
    lots = [
        make_lot_row("A", security, 1, 50) for security in ("CASH-ID", "fund", "S")
    ] + [make_lot_row("A", "S", 1, 50, price=2)]
    actual = run(
        history.pivot_break_counts,
        custodian_lots=[*lots, make_lot_row("clean", "S", 1, 1)],
        book_positions=[
            make_book_row("clean", "S", 1, 1),
            make_book_row(None, "S", 1, 1),
        ],
        custodian_securities=[(TODAY, "fund", None, None, "hf")],
    )
    assert actual == [(TODAY, "A", 1, 2, 1, 0, 4), (TODAY, "clean", 0, 0, 0, 0, 0)]
