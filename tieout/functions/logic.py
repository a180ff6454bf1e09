"""Helpers for combining and counting boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions are treated as false."""
    (first_label, first_condition), *remaining_cases = cases.items()
    case_expr = F.when(first_condition, first_label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def is_one_of(value: Column, *allowed: str) -> Column:
    """Null-safe ``isin``: return false for null, so that filtering on the negation keeps null rows."""
    return F.coalesce(value.isin(*allowed), F.lit(False))
