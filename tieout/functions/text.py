"""Strict parsers for string columns, and null-safe string predicates."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.logic import all_of
from tieout.functions.trees import bind_once


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier. Names from file headers may contain special characters."""
    return "`" + column.replace("`", "``") + "`"


def contains_text(value: Column, substring: str) -> Column:
    """Return whether the value contains the literal ``substring``; false for null."""
    return F.coalesce(value.contains(substring), F.lit(False))


def matches_text_filters(
    value: Column, include: Sequence[str], exclude: Sequence[str]
) -> Column:
    """Return whether the value contains every substring in ``include`` and none in ``exclude``."""
    return all_of(
        [
            F.lit(True),
            *map(value.contains, include),
            *[~value.contains(text) for text in exclude],
        ]
    )


def has_suffix(value: Column, suffix: str) -> Column:
    """Return whether the value ends with ``suffix``; false for null."""
    return F.coalesce(value.endswith(suffix), F.lit(False))


def strip_suffix(value: Column, length: int) -> Column:
    """Remove the last ``length`` characters, returning an empty string if the value is shorter."""
    return F.left(value, F.length(value) - length)


def normalize_text(value: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)


def matches_fully(value: Column, pattern: str) -> Column:
    """Return whether the entire value matches the regex. Avoids ``$``, which also accepts a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def parse_number(value: Column, signs: str = "+-") -> Column:
    """Parse digits with an optional sign and fraction. Anything else, including exponents and "NaN", returns null."""
    return F.when(
        matches_fully(value, rf"[{signs}]?[0-9]+(\.[0-9]+)?"), value.try_cast("double")
    )


def csv_line(fields: Column) -> Column:
    """Join a string array into one CSV line, quoting where needed. Nulls become empty fields."""

    def quote(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[",\r\n]|\A\z'), quoted_field).otherwise(field)

    return F.array_join(F.transform(fields, quote), ",", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line with an unknown number of fields, such as a header, and unquote each field."""

    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )

    comma_outside_quotes = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
    return F.transform(F.split(line, comma_outside_quotes), unquote)


def percent_decode(path: Column) -> Column:
    """Percent-decode a path segment. Unlike form decoding, this does not convert plus signs to spaces."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def from_json_strict(text: Column, data_type: str) -> Column:
    """Parse like ``from_json``, but return null unless the entire string is standard JSON.

    By default the parser returns partial results for truncated input and ignores anything after the first
    value. Wrapping the input in an object with a trailing sentinel field detects both cases.
    """
    wrapped_json = F.concat(F.lit('{"body":'), text, F.lit(',"is_whole":true}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(
        wrapped_json, f"body {data_type}, is_whole boolean", strict_options
    )
    return bind_once(
        parsed, lambda wrapper: F.when(wrapper["is_whole"], wrapper["body"])
    )
