"""Value cash and security transfers as of their trade date."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.currency import (
    CROSS_CURRENCY,
    CurrencyAmounts,
    convert_at_table_rate,
    convert_at_trade_rate,
    mark_to_market,
    sign_and_round,
)
from tieout.functions.logic import any_of, first_matching_label, is_one_of
from tieout.functions.securities import TRANSACTION_CASH_IDS
from tieout.functions.text import contains_text, quoted
from tieout.operators.joins import semi_join, lookup, salted_lookup
from tieout.operators.market_data import (
    average_quotes,
    fill_fx_daily,
    quote_days,
    with_market_price,
)
from tieout.settings import DEFAULT_VALUATION_RULES, ValuationRules
from tieout.storage.scratch import materialize

# The transaction types that move value into or out of an account.
INFLOW_TYPES = (
    "deposit",
    "transfer-cash-in",
    "transfer-security-in",
    "internal-transfer-cash-in",
    "internal-transfer-security-in",
)
OUTFLOW_TYPES = (
    "withdrawal",
    "transfer-cash-out",
    "transfer-security-out",
    "internal-transfer-cash-out",
    "internal-transfer-security-out",
)

CASH_ROUTES = ("own_rate", "table_rate")

_VALUATION_COLUMNS = {
    "security_name": "string",
    "security_currency": "string",
    "cross_rate": "double",
    "uom": "double",
    "market_price": "double",
    "route": "string",
    "value_trade": "double",
    "value_cad": "double",
    "value_usd": "double",
    "fx_defaulted": "boolean",
}
VALUATION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _VALUATION_COLUMNS.items()
)


class Market(NamedTuple):
    """Market and reference data used to value transfers. Each table has one row per key."""

    terms: DataFrame
    quotes: DataFrame
    quote_days: DataFrame
    rates: DataFrame

    @classmethod
    def of(
        cls,
        instruments: DataFrame,
        prices: DataFrame,
        fx_rates: DataFrame,
        base_currency: str,
    ) -> Market:
        """Build the lookup tables from the raw feeds, failing fast if a currency has two rates for one date."""
        if base_currency not in CROSS_CURRENCY:
            raise ValueError(
                f"The base currency must be CAD or USD, not {base_currency!r}."
            )
        terms = instruments.selectExpr(
            "instrument_id as security_id",
            "instrument_name as security_name",
            "currency as security_currency",
            "uom",
        )
        # Materialize the filled rates so Spark has size statistics to decide whether to broadcast them.
        rates = materialize(
            fill_fx_daily(fx_rates.where(F.col("base_currency") == base_currency))
        )
        return cls(terms.distinct(), average_quotes(prices), quote_days(prices), rates)


def _has_route(*routes: str) -> Column:
    return F.col("route").isin(*routes)


def route_transfers(book_transactions: DataFrame) -> DataFrame:
    """Select the non-cancelled transfers and assign each a valuation ``route``.

    Cash uses its trade FX rate, falling back to the daily rate. Securities use their stated value, falling back
    to the market price. Zero-quantity and legacy-security transfers have no market value and are dropped from
    the ``market`` route.
    """
    is_cash_transfer = ~F.col("transaction_type").contains("security")
    route_conditions = {
        "own_rate": is_cash_transfer & F.col("trade_fx_rate").isNotNull(),
        "table_rate": is_cash_transfer,
        "stated": F.col("market_value").isNotNull(),
    }
    is_unmarketable = F.col("quantity").eqNullSafe(0.0) | contains_text(
        F.col("security_id"), "-legacy"
    )
    return (
        book_transactions.where("is_cancelled = 'f'")
        .where(F.col("transaction_type").isin(*INFLOW_TYPES, *OUTFLOW_TYPES))
        .withColumn("route", first_matching_label(route_conditions, "market"))
        .where(~(_has_route("market") & is_unmarketable))
    )


def _with_cross_rates(
    transfers: DataFrame, rates: DataFrame, base_currency: str
) -> DataFrame:
    day_rates = rates.selectExpr(
        "rate_date as trade_date",
        "foreign_currency as transaction_currency",
        "rate as day_rate",
    )
    cross_rates = rates.where(
        F.col("foreign_currency") == CROSS_CURRENCY[base_currency]
    )
    transfers = lookup(transfers, day_rates, ["trade_date", "transaction_currency"])
    return lookup(
        transfers,
        cross_rates.selectExpr("rate_date as trade_date", "rate as cross_rate"),
        ["trade_date"],
    )


@cache
def _build_valuation_columns(
    base_currency: str, rules: ValuationRules
) -> Mapping[str, Column]:
    amount = F.col("amount")
    currency = F.col("transaction_currency")
    cross_rate = F.col("cross_rate")
    day_rate = F.coalesce("day_rate", F.lit(1.0))
    market_amount = F.col("quantity") * F.col("uom") * F.col("market_price")
    market_base = "USD" if rules.legacy_cross_rate else base_currency
    route_amounts = {
        "own_rate": convert_at_trade_rate(amount, currency, F.col("trade_fx_rate")),
        "table_rate": convert_at_table_rate(
            amount, day_rate, cross_rate, base_currency
        ),
        "stated": convert_at_table_rate(
            F.col("market_value"), day_rate, cross_rate, base_currency
        ),
        "market": mark_to_market(
            market_amount, F.col("security_currency"), currency, cross_rate, market_base
        ),
    }
    is_route = {route: _has_route(route) for route in route_amounts}
    is_outflow = F.col("transaction_type").isin(*OUTFLOW_TYPES)

    def signed_value(field: str) -> Column:
        value = F.coalesce(
            *[
                F.when(is_route[route], getattr(amounts, field))
                for route, amounts in route_amounts.items()
            ]
        )
        return sign_and_round(value, is_outflow)

    is_rate_missing = F.col("day_rate").isNull() & ~currency.eqNullSafe(base_currency)
    return {
        **{f"value_{field}": signed_value(field) for field in CurrencyAmounts._fields},
        "trade_fx_rate": F.when(is_route["table_rate"], day_rate).otherwise(
            F.col("trade_fx_rate")
        ),
        "cross_rate": F.when(~is_route["own_rate"], cross_rate),
        "uom": F.when(is_route["stated"] | is_route["market"], F.col("uom")),
        "fx_defaulted": (is_route["table_rate"] | is_route["stated"]) & is_rate_missing,
    }


def value_routed_transfers(
    transfers: DataFrame,
    market: Market,
    base_currency: str,
    rules: ValuationRules = DEFAULT_VALUATION_RULES,
) -> DataFrame:
    """Value routed transfers like ``value_transfers``, using a prepared ``Market`` that batches can share."""
    priced_days = None if rules.price_on_any_day else market.quote_days
    enriched = with_market_price(
        transfers, market.quotes, "trade_date", priced_days, "transaction_id"
    )
    enriched = salted_lookup(
        enriched, market.terms, ["security_id"], "transaction_id", TRANSACTION_CASH_IDS
    )
    enriched = _with_cross_rates(enriched, market.rates, base_currency)
    input_columns = [
        quoted(column) for column in transfers.columns if column != "route"
    ]
    return enriched.withColumns(_build_valuation_columns(base_currency, rules)).select(
        *input_columns, *_VALUATION_COLUMNS
    )


def value_transfers(
    book_transactions: DataFrame,
    instruments: DataFrame,
    prices: DataFrame,
    fx_rates: DataFrame,
    base_currency: str = "USD",
    rules: ValuationRules = DEFAULT_VALUATION_RULES,
) -> DataFrame:
    """Compute each transfer's signed value in trade currency, CAD and USD, handling all routes in one pass.

    A currency with no rate on the trade date is converted at 1 and flagged in ``fx_defaulted``, unless
    it is the base currency. Quotes are filtered to the transferred securities before averaging and sorting.
    """
    transfers = route_transfers(book_transactions)
    quotes = average_quotes(semi_join(prices, transfers, ["security_id"]))
    market = Market.of(instruments, prices, fx_rates, base_currency)._replace(
        quotes=quotes
    )
    return value_routed_transfers(transfers, market, base_currency, rules)


def find_valuation_gaps(valuations: DataFrame) -> DataFrame:
    """Return one row per transfer and reason why its value is missing or unreliable."""
    security_currency = F.col("security_currency")
    reasons = {
        "fx_defaulted": F.col("fx_defaulted"),
        "no_cross_rate": ~_has_route("own_rate") & F.col("cross_rate").isNull(),
        "no_price": _has_route("market") & F.col("market_price").isNull(),
        "no_instrument": _has_route("market")
        & (security_currency.isNull() | F.col("uom").isNull()),
        "unsupported_currency": (
            _has_route("own_rate")
            & ~is_one_of(F.col("transaction_currency"), *CROSS_CURRENCY)
        )
        | (
            _has_route("market")
            & security_currency.isNotNull()
            & ~is_one_of(security_currency, *CROSS_CURRENCY)
        ),
    }
    reasons["other"] = (
        F.col("value_cad").isNull() | F.col("value_usd").isNull()
    ) & ~any_of(reasons.values())
    reason = F.explode(
        F.array([F.when(condition, name) for name, condition in reasons.items()])
    )
    return valuations.select(
        "transaction_id", reason.alias("reason"), "route", "trade_date"
    ).where("reason is not null")
