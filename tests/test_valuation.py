"""Tests for transfer valuation and market data, with hand-calculated expected values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import read_report_rows, collect_sorted_rows, write_feeds
from tieout import ValuationRules
from tieout.operators import valuation as operators
from tieout.plans import valuation
from tieout.sources.feeds import FeedReader
from tieout.sources.schemas import (
    BOOK_TRANSACTIONS,
    FX_RATES,
    INSTRUMENTS,
    SECURITY_PRICES,
)

ARRIVED_AT = datetime(2024, 1, 9, tzinfo=UTC)


def january(day):
    return date(2024, 1, day)


# Each case is (day, transaction type, currency, column overrides, expected values in trade currency, CAD and USD).
TRANSFERS = [
    (3, "deposit", "CAD", {"trade_fx_rate": 2}, (100, 100, 50)),
    (3, "deposit", "EUR", {"trade_fx_rate": 2}, (100, None, None)),
    (3, "deposit", "CAD", {"trade_fx_rate": 0}, (100, 100, None)),
    (4, "withdrawal", "CAD", {}, (-100, -100, -80)),
    (4, "deposit", "EUR", {}, (100, 156.25, 125)),
    (2, "deposit", "EUR", {}, (100, 125, 100)),
    (6, "deposit", "CAD", {}, (100, None, 100)),
    (
        5,
        "transfer-security-in",
        "USD",
        {"security_id": "SEC2", "market_value": 200, "trade_fx_rate": 2},
        (200, 320, 200),
    ),
    (
        4,
        "transfer-security-out",
        "CAD",
        {"security_id": "SEC1", "quantity": 10},
        (-110, -110, -88),
    ),
    (
        3,
        "transfer-security-in",
        "CAD",
        {"security_id": "SEC1", "quantity": 10},
        (None, None, None),
    ),
    (4, "transfer-security-in", "CAD", {"security_id": "SEC1", "quantity": 0}, None),
    (
        4,
        "transfer-security-in",
        "CAD",
        {"security_id": "SEC1-legacy", "quantity": 1},
        None,
    ),
    (4, "deposit", "CAD", {"is_cancelled": "t"}, None),
    (4, "buy", "CAD", {}, None),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    defaults = {"is_cancelled": "f", "amount": 100}
    return write_feeds(
        tmp_path_factory.mktemp("transfers"),
        book_transactions=[
            dict(
                defaults,
                transaction_id=transaction_id,
                trade_date=january(day),
                transaction_type=transaction_type,
                transaction_currency=currency,
            )
            | overrides
            for transaction_id, (
                day,
                transaction_type,
                currency,
                overrides,
                _,
            ) in enumerate(TRANSFERS)
        ],
        instruments=[("SEC1", "First", "CAD", 1), ("SEC2", "Second", "USD", 1)],
        security_prices=[
            ("SEC1", january(2), 10, ARRIVED_AT),
            ("SEC1", january(2), 12, ARRIVED_AT),
            ("SEC2", january(4), 7, ARRIVED_AT),
        ],
        fx_rates=[
            (january(2), "USD", "CAD", 1.25),
            (january(5), "USD", "CAD", 1.6),
            (january(3), "USD", "EUR", 0.8),
            (january(4), "CAD", "USD", 0.8),
        ],
    )


def test_values_transfers_with_all_four_methods(spark, data, out):
    valued_df = valuation.value_transfers(spark, data, output_dir=out)
    expected = [
        (transaction_id, *values)
        for transaction_id, (*_, values) in enumerate(TRANSFERS)
        if values
    ]
    assert (
        collect_sorted_rows(
            valued_df, "transaction_id", "value_trade", "value_cad", "value_usd"
        )
        == expected
    )
    header, *rows = read_report_rows(f"{out}/transfer_values")
    assert header[-1] == "TransferValueUSD"
    assert [int(row[0]) for row in rows] == [5, 0, 1, 2, 9, 3, 4, 8, 7, 6]


def test_market_value_is_unchanged_with_cad_base_currency(spark, data):
    valued_df = valuation.value_transfers_cad_base(spark, data).where(
        "transaction_id = 8"
    )
    assert collect_sorted_rows(valued_df, "value_cad", "value_usd") == [(-110, -88)]


def test_price_on_any_day_and_legacy_cross_rate_rules(spark, data):
    any_day_df = valuation.value_transfers(
        spark, data, valuation_rules=ValuationRules(price_on_any_day=True)
    )
    assert collect_sorted_rows(any_day_df.where("transaction_id = 9"), "value_cad") == [
        (110,)
    ]
    legacy_df = valuation.value_transfers_cad_base(
        spark, data, valuation_rules=ValuationRules(legacy_cross_rate=True)
    )
    assert collect_sorted_rows(legacy_df.where("transaction_id = 8"), "value_usd") == [
        (-137.5,)
    ]


def test_valuation_gaps_include_reason_codes(spark, data):
    assert collect_sorted_rows(
        valuation.valuation_gaps(spark, data), "transaction_id", "reason"
    ) == [
        (1, "unsupported_currency"),
        (2, "other"),
        (5, "fx_defaulted"),
        (6, "fx_defaulted"),
        (6, "no_cross_rate"),
        (9, "no_price"),
    ]


def test_undeclared_columns_pass_through(spark, data):
    transactions_df, *market_dfs = map(
        FeedReader(spark, data).read,
        (BOOK_TRANSACTIONS, INSTRUMENTS, SECURITY_PRICES, FX_RATES),
    )
    valued_df = operators.value_transfers(
        transactions_df.withColumn("Desk No.", F.lit("007")), *market_dfs
    )
    assert valued_df.columns[len(transactions_df.columns)] == "Desk No."


def test_rejects_unsupported_base_currency(spark, data):
    with pytest.raises(ValueError, match="CAD or USD"):
        valuation.value_transfers(spark, data, base_currency="EUR")
