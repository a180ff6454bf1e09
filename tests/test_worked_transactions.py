"""Tests for transaction, price and transfer jobs, with hand-calculated expected results."""

from datetime import date

from tieout.plans import audits, valuation

NAN = float("nan")
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)
FRIDAY = date(2025, 3, 21)
SUNDAY = date(2025, 3, 23)
MONDAY = date(2025, 3, 24)


def make_book_transactions(*rows):
    """Build book transactions with sequential IDs starting at 1, not cancelled by default."""
    return [
        {"transaction_id": transaction_id, "is_cancelled": "f"} | row
        for transaction_id, row in enumerate(rows, 1)
    ]


def make_transfer_row(account, kind, amount, day=MONDAY, currency="USD", ref=None):
    """Build a cash transfer with a trade FX rate of 2 CAD per USD."""
    fields = {
        "transaction_type": kind,
        "amount": amount,
        "transaction_currency": currency,
        "trade_fx_rate": 2,
    }
    return fields | {
        "custodian_account_id": account,
        "trade_date": day,
        "transfer_ref": ref,
    }


def make_trade_row(
    guid, account="A", day=FRIDAY, quantity="1", amount=None, security="S"
):
    return FRIDAY, guid, account, security, "BUY", str(day), quantity, amount


def test_unloaded_custodian_transactions(run):
    custodian_rows = [
        (FRIDAY, "lost", "b"),
        (MONDAY, "lost", "B"),
        (MONDAY, "lost", None),
        (MONDAY, None, "A"),
    ]
    custodian_rows += [(MONDAY, guid, None) for guid in ("fee only", "cancelled")]
    cancelled_row = {"origin_id": "cancelled-1", "is_cancelled": "t"}
    book_rows = make_book_transactions(
        {"origin_id": "LOST-1"}, {"origin_id": "fee only-2"}, cancelled_row
    )
    actual = run(
        audits.unloaded_custodian_transactions,
        custodian_transactions=custodian_rows,
        book_transactions=book_rows,
    )
    assert actual == [("cancelled", None, MONDAY, 1, 0), ("lost", "B", FRIDAY, 3, 3)]


def test_duplicate_loads(run):
    duplicate_row = {
        "origin_id": "G-1",
        "custodian_account_id": "B",
        "load_date": MONDAY,
    }
    other_rows = [
        {"origin_id": origin_id}
        for origin_id in ("G-1", "G-2", "g-1", None, None, "G-1")
    ]
    actual = run(
        audits.duplicate_loads,
        book_transactions=make_book_transactions(
            duplicate_row | {"is_cancelled": "t"}, *other_rows, duplicate_row
        ),
    )
    assert actual == [(7, "G-1", None, None, 2, 3), (8, "G-1", "B", MONDAY, 2, 3)]


def test_match_orphan_transactions(run):
    trade = {
        "custodian_account_id": "A",
        "security_id": "USD",
        "trade_date": FRIDAY,
        "amount": -5,
    }
    orphans = [
        {"origin_id": "G1-1"} | trade,
        {"origin_id": "g1-1"},
        {"origin_id": "G1"},
        trade,
        {"origin_id": "X-1"},
    ]
    matching_trades = [
        make_trade_row(guid, amount="5.0", security="CASH-ID") for guid in ("T2", "T1")
    ]
    actual = run(
        audits.match_orphan_transactions,
        book_transactions=make_book_transactions(
            *[
                row | {"load_date": MONDAY, "load_file": "transactions.csv"}
                for row in orphans
            ]
        ),
        custodian_transactions=[
            make_trade_row("G1"),
            make_trade_row(" G1"),
            *matching_trades,
        ],
    )
    assert actual == [
        (1, "other_day", "G1", 1),
        (2, "spelling", " G1", 2),
        (3, "spelling", " G1", 2),
        (4, "same_trade", "T1", 2),
        (5, "none", None, 0),
    ]


def test_position_roll_forward(run):
    closing_units = {"explained": 15.09, "at tolerance": 15.1, "early trade": 15}
    lots = [
        (FRIDAY, FRIDAY, account, "S", 10) for account in [*closing_units, "vanished"]
    ]
    lots += [
        (MONDAY, None, account, "S", units) for account, units in closing_units.items()
    ]
    lots += [(MONDAY, MONDAY, None, "S", 9)]
    trade_dates = {
        "explained": SUNDAY,
        "at tolerance": MONDAY,
        "early trade": FRIDAY,
        "no lots": MONDAY,
    }
    trades = [
        make_trade_row(account, account, day, "5")
        for account, day in trade_dates.items()
    ]
    assert run(
        audits.position_roll_forward, custodian_lots=lots, custodian_transactions=trades
    ) == [
        (MONDAY, "at tolerance", "S", 10, 5, 15.1, 0.1),
        (MONDAY, "early trade", "S", 10, 0, 15, 5),
        (MONDAY, "no lots", "S", 0, 5, 0, -5),
        (MONDAY, "vanished", "S", 10, 0, 0, -10),
    ]


def test_household_monthly_flows(run):
    transfers = [
        make_transfer_row("A", "deposit", 10, FEBRUARY),
        make_transfer_row("A", "deposit", 0.05),
        make_transfer_row(None, "deposit", 1),
    ]
    transfers += [
        make_transfer_row("A", "internal-transfer-cash-out", 3),
        make_transfer_row("A", "deposit", 9, currency="EUR"),
    ]
    actual = run(
        valuation.household_monthly_flows,
        book_transactions=make_book_transactions(
            *transfers, make_transfer_row("A", "deposit", 9, day=None)
        ),
        custodian_accounts=[
            (MONDAY, account, None, None, "C") for account in ("A", None)
        ],
        custodian_clients=[(MONDAY, "C", "H")],
    )
    assert actual == [
        ("H", FEBRUARY, 1, 0, 20, 0, 20, 20),
        ("H", MARCH, 3, 1, 0.1, -6, -5.9, 14.1),
        (None, MARCH, 1, 0, 2, 0, 2, 2),
    ]


def test_transfers_vs_nav_deposits(run):
    deposits = {"at limit": 21, "beyond": 21.0001, "unvalued": 5, "blank": None}
    nav_rows = [
        ("production", "accounts", "f.csv", "", account, FRIDAY, value)
        for account, value in deposits.items()
    ]
    transfers = [
        make_transfer_row(
            account, "deposit", 10, currency="EUR" if account == "unvalued" else "USD"
        )
        for account in deposits
    ]
    assert run(
        valuation.transfers_vs_nav_deposits,
        nav_history=nav_rows,
        book_transactions=make_book_transactions(*transfers),
    ) == [
        ("at limit", MARCH, 20, 21, 1, "ok"),
        ("beyond", MARCH, 20, 21.0001, 1.0001, "break"),
        ("blank", MARCH, 20, None, None, "no_nav"),
        ("unvalued", MARCH, 0, 5, 5, "unvalued"),
    ]


def test_internal_transfer_imbalances(run):
    def make_leg(ref, direction, amount, **kwargs):
        return make_transfer_row(
            "A", f"internal-transfer-cash-{direction}", amount, ref=ref, **kwargs
        )

    outgoing_legs = [
        make_leg(ref, "out", 10, day=FRIDAY) for ref in (1, 2, 3, 4, 5, None)
    ]
    incoming_legs = [
        make_leg(1, "in", 11),
        make_leg(2, "in", 11.0001),
        make_leg(3, "in", 5),
        make_leg(3, "in", 5),
    ]
    incoming_legs += [make_leg(4, "in", 10, currency="EUR")]
    transfers = make_book_transactions(
        *outgoing_legs, *incoming_legs, make_leg(5, "in", 10) | {"is_cancelled": "t"}
    )
    assert run(valuation.internal_transfer_imbalances, book_transactions=transfers) == [
        (2, 1, 1, 1.0001, FRIDAY, MONDAY, "unbalanced"),
        (3, 1, 2, 0, FRIDAY, MONDAY, "extra_leg"),
        (4, 1, 1, -10, FRIDAY, MONDAY, "unvalued"),
        (5, 1, 0, -10, FRIDAY, FRIDAY, "missing_leg"),
    ]


def test_linked_account_groups(run):
    links = [
        ("b", 1),
        ("c", 1),
        ("c", 2),
        ("Z", 2),
        ("alone", 3),
        (None, 3),
        (None, 1),
        ("unlinked", None),
    ]
    rows = [make_transfer_row(account, "buy", 1, ref=ref) for account, ref in links]
    cancelled_row = make_transfer_row("alone", "buy", 1, ref=1) | {"is_cancelled": "t"}
    actual = run(
        valuation.linked_account_groups,
        book_transactions=make_book_transactions(*rows, cancelled_row),
    )
    assert actual == [
        ("Z", "Z", 3),
        ("alone", "alone", 1),
        ("b", "Z", 3),
        ("c", "Z", 3),
    ]
