"""Convert amounts to the trade currency and the two reporting currencies, CAD and USD."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.numbers import MONEY_PLACES, round_half_even

# Maps the FX base currency to the other reporting currency.
CROSS_CURRENCY = {"USD": "CAD", "CAD": "USD"}


class CurrencyAmounts(NamedTuple):
    """An amount expressed in the trade currency, CAD and USD."""

    trade: Column
    cad: Column
    usd: Column


def _amounts_from_base(
    trade_amount: Column, base_amount: Column, cross_amount: Column, base_currency: str
) -> CurrencyAmounts:
    return (
        CurrencyAmounts(trade_amount, cad=cross_amount, usd=base_amount)
        if base_currency == "USD"
        else CurrencyAmounts(trade_amount, cad=base_amount, usd=cross_amount)
    )


def _convert_directly(
    amount: Column, currency: Column, cross_rate: Column, base_currency: str
) -> CurrencyAmounts:
    """Convert between the reporting currencies. The CAD and USD amounts are null for any other currency."""
    is_base = currency == base_currency
    is_cross = currency == CROSS_CURRENCY[base_currency]
    base_amount = F.when(is_base, amount).when(
        is_cross, F.try_divide(amount, cross_rate)
    )
    cross_amount = F.when(is_cross, amount).when(is_base, amount * cross_rate)
    return _amounts_from_base(amount, base_amount, cross_amount, base_currency)


def convert_at_trade_rate(
    amount: Column, currency: Column, cad_per_usd: Column
) -> CurrencyAmounts:
    """Convert a cash amount at the FX rate agreed for the trade."""
    return _convert_directly(amount, currency, cad_per_usd, "USD")


def convert_at_table_rate(
    amount: Column, rate: Column, cross_rate: Column, base_currency: str
) -> CurrencyAmounts:
    """Convert an amount in any currency via the base currency. Both rates are in foreign units per base unit."""
    base_amount = F.try_divide(amount, rate)
    return _amounts_from_base(
        amount, base_amount, base_amount * cross_rate, base_currency
    )


def mark_to_market(
    market_value: Column,
    security_currency: Column,
    trade_currency: Column,
    cross_rate: Column,
    base_currency: str,
) -> CurrencyAmounts:
    """Convert a market value from the security's currency, which may differ from the trade currency."""
    _, cad, usd = _convert_directly(
        market_value, security_currency, cross_rate, base_currency
    )
    return CurrencyAmounts(
        F.when(trade_currency == "CAD", cad).when(trade_currency == "USD", usd),
        cad,
        usd,
    )


def sign_and_round(value: Column, is_outflow: Column) -> Column:
    """Negate outflows, regardless of their original sign, and round to four decimal places for reporting."""
    return round_half_even(
        value * F.when(is_outflow, -1.0).otherwise(1.0), MONEY_PLACES
    )
