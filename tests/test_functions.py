import csv
import io
import json
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tieout.functions import dates, numbers, text
from tieout.functions.report_json import metric_category_id
from tieout.functions.securities import classify_security
from tieout.functions.trees import array_nesting


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on a list of values, preserving order."""

    def evaluate(column_fn, values, data_type="string"):
        column = F.explode(
            F.array([F.lit(value).cast(data_type) for value in values])
        ).alias("value")
        return [
            result
            for (result,) in spark.range(0, 1, 1, 1)
            .select(column)
            .select(column_fn(F.col("value")))
            .collect()
        ]

    return evaluate


def test_rounding_scales_first_and_breaks_ties_to_even(apply):
    values = [9.995, 0.125, 0.135, 0.096, 2.675, -0.001]
    rounded = apply(lambda value: numbers.round_half_even(value, 2), values, "double")
    assert rounded == list(np.round(values, 2)) and rounded[0] == 9.99
    assert str(rounded[-1]) == "0.0"


def test_exact_sum_is_order_independent_and_ignores_null_and_nan(spark):
    df = spark.range(1).select(
        F.explode(F.lit([1e15, 0.1, -1e15, 0.2, float("nan"), None])).alias("value")
    )
    for reordered_df in (df, df.orderBy("value"), df.repartition(5)):
        assert reordered_df.agg(numbers.exact_sum("value")).first()[0] == 0.3
    assert df.where("value is null").agg(numbers.exact_sum("value")).first()[0] == 0


def test_exact_sum_handles_extreme_magnitudes(spark):
    for values, expected in [
        ([1e30, 0.1, -1e30, 0.2], 0.3),
        ([1e300, 1e300, 1.0, float("inf")], 2e300),
    ]:
        df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
        assert df.agg(numbers.exact_sum("value")).first()[0] == expected


def test_parse_date_is_strict(apply):
    valid = ["2024-02-29", "20240229", "  2024-02-29 "]
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-0229",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(dates.parse_date, valid + invalid) == [date(2024, 2, 29)] * 3 + [
        None
    ] * len(invalid)


def test_parse_number_is_strict(apply):
    invalid = [
        "1e3",
        "1.",
        ".5",
        "1,000",
        "NaN",
        "Infinity",
        "1d",
        "1\n",
        "١",
        "",
        None,
    ]
    assert apply(text.parse_number, ["-1.50", "+007", *invalid]) == [-1.5, 7.0] + [
        None
    ] * len(invalid)


def test_epoch_millis_to_date_uses_utc(apply):
    millis = [1706659200000, 1706745599999, -1, 2**62]
    assert apply(dates.epoch_millis_to_date, millis, "bigint") == [
        date(2024, 1, 31)
    ] * 2 + [date(1969, 12, 31), None]


def test_strip_suffix_of_short_text_is_empty(apply):
    assert apply(
        lambda value: text.strip_suffix(value, 2), ["T1-1", "-1", "x", None]
    ) == ["T1", "", "", None]


def test_contains_text_matches_underscore_literally_and_is_false_for_null(apply):
    assert apply(lambda value: text.contains_text(value, "_"), ["a_b", "ab", None]) == [
        True,
        False,
        False,
    ]


def test_unknown_security_types_are_marketable(apply):
    categories = apply(classify_security, ["ca", "rp", "zp", "eq", "PE", None])
    assert categories == [
        "Cashlike",
        "True PE",
        "Non Marketable",
        "Marketable",
        "Marketable",
        "Marketable",
    ]


def test_metric_category_id_appends_only_valid_custom_period_date_ranges(apply):
    def get_category_ids(end_date):
        return apply(
            lambda slug: metric_category_id(slug, F.lit("20240131"), F.lit(end_date)),
            ["gain-custom-period", "gain"],
        )

    assert get_category_ids(" 2024-02-29") == [
        "gain-custom-period|from_2024-01-31_to_2024-02-29",
        "gain",
    ]
    assert get_category_ids("soon") == ["gain-custom-period", "gain"]


def test_from_json_strict_returns_null_for_malformed_json(apply):
    payloads = [
        ' {"a": 1} ',
        '{"a": 0, "a": 1}',
        '{"a": 1',
        '{"a": 1, "b": [',
        '{"a": 1} x',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
    ]
    assert (
        apply(
            lambda value: text.from_json_strict(value, "struct<a: int>")["a"], payloads
        )
        == [1, 1] + [None] * 6
    )


def test_array_nesting_ignores_siblings_and_brackets_in_strings(apply):
    values = [
        {},
        [[], [], []],
        ["]]]", [['\\"[[[', "\\"]]],
        {"long": '"' * 20_000, "below": [[[[]]]]},
    ]
    assert apply(array_nesting, [json.dumps(value) for value in values]) == [0, 2, 3, 4]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é'), min_size=1, max_size=4), min_size=1, max_size=6
    )
)
def test_csv_lines_round_trip_and_match_csv_module(apply, records):
    lines = apply(text.csv_line, records, "array<string>")
    assert list(csv.reader(io.StringIO("\n".join(lines)))) == records
    assert apply(text.csv_fields, lines) == records
