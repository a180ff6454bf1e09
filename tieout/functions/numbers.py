"""Rounding and aggregation helpers whose results do not depend on partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tieout.functions.text import quoted

UNIT_PLACES = 8
MONEY_PLACES = 4

# Leaves headroom below Spark's maximum precision of 38 to add and subtract totals without losing scale.
_DECIMAL_PRECISION = 32

# Thousands of values below this magnitude can be summed exactly. Doubles this large have no fractional part anyway.
_MAX_EXACT_MAGNITUDE = 1e20


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Feeds use NaN for missing values, but Spark orders it above every other number."""
    return F.expr(f"nanvl({quoted(column)}, null)")


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even at ``places`` decimal places, using double arithmetic throughout.

    ``round`` and ``bround`` use the decimal representation instead and turn 9.995 into 10.00, which would
    change the outcome of a check with a tolerance of 10. Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**places)
    return F.rint(value * scale) / scale + 0.0


def abs_diff(left: Column, right: Column, places: int | None = None) -> Column:
    """Return the absolute difference, rounded if ``places`` is given."""
    difference = F.abs(left - right)
    return difference if places is None else round_half_even(difference, places)


def within_tolerance(difference: Column, tolerance: float) -> Column:
    """Return whether the absolute difference is below the tolerance. A difference equal to it is a break."""
    return F.abs(difference) < float(tolerance)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, _to_column(value))


def _to_decimal(value: Column, places: int) -> Column:
    return value.cast(f"decimal({_DECIMAL_PRECISION},{places})")


def _multiply_decimal(value: Column, multiplier: Column, places: int) -> Column:
    """Multiply a decimal by an integer in two parts, since Spark would reduce the scale of a single product."""
    integer_part = F.floor(value)
    multiplier = multiplier.cast("decimal(12,0)")
    fraction = (value - integer_part).cast(f"decimal({places + 1},{places})")
    return _to_decimal(
        _to_decimal(integer_part * multiplier, places)
        + _to_decimal(fraction * multiplier, places),
        places,
    )


def try_to_decimal(value: Column | str, places: int = UNIT_PLACES) -> Column:
    """Cast to decimal, returning null if the value is missing or too large."""
    return _to_decimal(
        F.when(F.abs(value) < _MAX_EXACT_MAGNITUDE, _to_column(value)), places
    )


@dataclass(frozen=True, eq=False)
class Amount:
    """A number of any magnitude that uses decimal arithmetic, so sums do not depend on row order.

    A value too large for the decimal ``exact``, which only occurs in a corrupt feed, is stored in the double
    ``excess``. It then appears in the result instead of overflowing, and once it is reversed the sum is exact again.
    ``exact`` is null if the amount is missing, and a null ``excess`` is treated as zero.
    """

    exact: Column
    excess: Column
    places: int

    @classmethod
    def of(
        cls, value: Column | str, places: int = UNIT_PLACES, times: Column | None = None
    ) -> Amount:
        """Build an amount from a double, optionally multiplied by the integer ``times``. Null, NaN and infinity are missing."""
        product = _to_column(value) if times is None else _to_column(value) * times
        fits_decimal = F.abs(product) < _MAX_EXACT_MAGNITUDE
        is_finite = F.abs(product) < math.inf
        decimal_value = _to_decimal(
            F.when(fits_decimal, _to_column(value)).when(is_finite, 0), places
        )
        exact = (
            decimal_value
            if times is None
            else _multiply_decimal(decimal_value, times, places)
        )
        return cls(exact, F.when(~fits_decimal & is_finite, product), places)

    @classmethod
    def stored(cls, name: str, places: int = UNIT_PLACES) -> Amount:
        """Reference an amount stored under ``name`` by ``columns``."""
        return cls(F.col(name), F.col(f"{name}_excess"), places)

    @staticmethod
    def ddl(name: str, places: int = UNIT_PLACES) -> str:
        """Return the DDL schema of the two columns produced by ``columns``."""
        return f"{name} decimal({_DECIMAL_PRECISION},{places}), {name}_excess double"

    def columns(self, name: str) -> list[Column]:
        return [self.exact.alias(name), self.excess.alias(f"{name}_excess")]

    def to_double(self) -> Column:
        return self.exact.cast("double") + or_zero(self.excess)

    def or_zero(self) -> Amount:
        return Amount(or_zero(self.exact), self.excess, self.places)

    def __sub__(self, other: Amount) -> Amount:
        return Amount(
            self.exact - other.exact,
            or_zero(self.excess) - or_zero(other.excess),
            self.places,
        )

    def sum(self, over: WindowSpec | None = None) -> Amount:
        """Sum as an aggregate, or as a window function if ``over`` is given. The result is null if there are no amounts."""
        exact, excess = (
            F.sum(part) if over is None else F.sum(part).over(over)
            for part in (self.exact, self.excess)
        )
        return Amount(_to_decimal(exact, self.places), excess, self.places)

    def total(self) -> Amount:
        """Sum as an aggregate, returning 0 if there are no amounts."""
        return self.sum().or_zero()

    def is_exact(self) -> Column:
        return or_zero(self.excess) == 0

    def exceeds(self, limit: float) -> Column:
        """Return whether the absolute amount is greater than the limit."""
        return self._beyond(limit) > 0

    def reaches(self, limit: float) -> Column:
        """Return whether the absolute amount is greater than or equal to the limit."""
        return self._beyond(limit) >= 0

    def _beyond(self, limit: float) -> Column:
        approx_diff = F.abs(self.to_double()) - float(limit)
        if abs(limit) >= _MAX_EXACT_MAGNITUDE:
            return approx_diff
        return F.when(
            self.is_exact(), (F.abs(self.exact) - Decimal(str(limit))).cast("double")
        ).otherwise(approx_diff)


def exact_sum(value: Column | str, places: int = UNIT_PLACES) -> Column:
    """Sum the values using ``Amount`` arithmetic and return the aggregate as a double."""
    amount = Amount.of(value, places)
    return or_zero(F.sum(amount.exact).cast("double")) + or_zero(F.sum(amount.excess))
