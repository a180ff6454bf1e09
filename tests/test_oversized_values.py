"""Tests that an oversized value appears in a job's output instead of failing the job. All values are synthetic."""

import json
from datetime import date

from tests.support import create_feed_df, collect_sorted_rows
from tieout.functions.numbers import Amount
from tieout.plans import audits, nav_checks, nested_reports, valuation
from tieout.sources.schemas import CUSTODIAN_LOTS
from tieout.streaming.positions import LotIngestion

# A 37-digit power of two, so scaling and halving it introduce no rounding error.
OVERSIZED_VALUE = 2.0**120
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)
FRIDAY = date(2025, 3, 21)
MONDAY = date(2025, 3, 24)
HIERARCHY = {
    "custodian_accounts": [(MONDAY, "A", None, None, "C")],
    "custodian_clients": [(MONDAY, "C", "H")],
}


def make_transfer_row(number, amount, kind="deposit", day=MONDAY):
    """Build a USD cash transfer row with a trade FX rate of 2 CAD per USD."""
    trade_fields = {
        "transaction_type": kind,
        "amount": amount,
        "transaction_currency": "USD",
        "trade_fx_rate": 2,
    }
    booking_fields = {"transaction_id": number, "is_cancelled": "f", "transfer_ref": 1}
    return (
        trade_fields | booking_fields | {"custodian_account_id": "A", "trade_date": day}
    )


def make_nav_row(day, level="accounts", key="A", **measures):
    file_metadata = {
        "environment": "production",
        "entity_level": level,
        "file_name": f"{key}.csv",
        "file_header": "",
    }
    return file_metadata | {"entity_key": key, "nav_date": day} | measures


def run_streaming_job(job, feed, *rows):
    for batch_id, row in enumerate(rows):
        job.apply(job.prepare(create_feed_df(job.spark, feed, [row])), batch_id)
    return job


def test_sum_stays_exact_when_oversized_amounts_offset(spark):
    values = [
        OVERSIZED_VALUE,
        0.1,
        None,
        float("nan"),
        0.2,
        float("inf"),
        -OVERSIZED_VALUE,
    ]
    df = spark.createDataFrame(zip(values), "value double")
    total = Amount.of("value").sum()
    agg_exprs = [total.to_double(), total.reaches(0.3), total.exceeds(0.3)]
    assert tuple(df.agg(*agg_exprs).first()) == (0.3, True, False)
    assert tuple(df.where("isnan(value)").agg(*agg_exprs).first()) == (None, None, None)


def test_oversized_trade_is_reported_as_position_break(run):
    lots = [(day, day, "A", "S", 10) for day in (FRIDAY, MONDAY)]
    trades = [(MONDAY, "G", "A", "S", "BUY", str(MONDAY), str(int(OVERSIZED_VALUE)))]
    actual = run(
        audits.position_roll_forward, custodian_lots=lots, custodian_transactions=trades
    )
    assert actual == [(MONDAY, "A", "S", 10, OVERSIZED_VALUE, 10, -OVERSIZED_VALUE)]


def test_cumulative_flow_stays_exact_after_oversized_deposit_is_reversed(run):
    transfers = [
        make_transfer_row(1, OVERSIZED_VALUE, day=FEBRUARY),
        make_transfer_row(2, 0.05, day=FEBRUARY),
        make_transfer_row(3, OVERSIZED_VALUE, "withdrawal"),
    ]
    actual = run(
        valuation.household_monthly_flows, book_transactions=transfers, **HIERARCHY
    )
    assert [row[-2:] for row in actual] == [
        (2 * OVERSIZED_VALUE, 2 * OVERSIZED_VALUE),
        (-2 * OVERSIZED_VALUE, 0.1),
    ]


def test_oversized_deposit_is_reported_as_break_against_nav(run):
    feeds = {
        "book_transactions": [make_transfer_row(1, OVERSIZED_VALUE)],
        "nav_history": [make_nav_row(FRIDAY, net_deposits=OVERSIZED_VALUE)],
    }
    assert run(valuation.transfers_vs_nav_deposits, **feeds) == [
        ("A", MARCH, 2 * OVERSIZED_VALUE, OVERSIZED_VALUE, -OVERSIZED_VALUE, "break")
    ]


def test_oversized_transfer_leg_is_reported_as_unbalanced(run):
    legs = [
        make_transfer_row(1, 0.5, "internal-transfer-cash-out"),
        make_transfer_row(2, OVERSIZED_VALUE, "internal-transfer-cash-in"),
    ]
    actual = run(valuation.internal_transfer_imbalances, book_transactions=legs)
    assert actual == [(1, 1, 1, OVERSIZED_VALUE, MONDAY, MONDAY, "unbalanced")]


def test_oversized_closing_value_is_reported_as_roll_forward_break(run):
    rows = [
        make_nav_row(day, market_value_eop=value, net_additions=0, gain=0)
        for day, value in [(FEBRUARY, 1), (MARCH, OVERSIZED_VALUE)]
    ]
    assert [
        row[-3:] for row in run(nav_checks.nav_roll_forward_check, nav_history=rows)
    ] == [(1, OVERSIZED_VALUE, OVERSIZED_VALUE)]


def test_oversized_account_value_breaks_only_rollups_that_omit_it(run):
    market_values = {
        ("accounts", "A"): OVERSIZED_VALUE,
        ("clients", "C"): OVERSIZED_VALUE,
        ("households", "H"): 1,
    }
    rows = [
        make_nav_row(MARCH, level, key, market_value_eop=value)
        for (level, key), value in market_values.items()
    ]
    actual = run(nav_checks.nav_hierarchy_check, nav_history=rows, **HIERARCHY)
    assert [(row[2], *row[-2:]) for row in actual] == [
        ("C", 0, False),
        ("H", -OVERSIZED_VALUE, True),
    ]


def test_oversized_leaf_value_is_reported_as_subtotal_break(run):
    def make_item(value, *children):
        return {
            "data": [{"category_id": "market-value", "value": value}],
            "items": children,
        }

    body = json.dumps(
        {
            "categories": [{"id": "market-value"}],
            "items": [make_item(1, make_item(OVERSIZED_VALUE), make_item(1))],
        }
    )
    replies = [(1, None, "holdings", "accounts", "E", 200, "{}", body)]
    actual = run(nested_reports.report_subtotal_check, service_replies=replies)
    assert [row[-3:] for row in actual] == [(1, OVERSIZED_VALUE, -OVERSIZED_VALUE)]


def test_lot_ingestion_continues_after_oversized_values(spark, out):
    lots = [
        (MONDAY, MONDAY, "A", "S", units, 1, market_value)
        for units, market_value in [
            (OVERSIZED_VALUE, OVERSIZED_VALUE),
            (0.1, 1),
            (-OVERSIZED_VALUE, 1),
        ]
    ]
    job = run_streaming_job(LotIngestion(spark, out), CUSTODIAN_LOTS, *lots)
    assert collect_sorted_rows(job.control_totals()) == [
        (MONDAY, "S", 3, 0, 0.1, OVERSIZED_VALUE)
    ]
