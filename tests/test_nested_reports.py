"""Tests for flattening nested reports. All service replies are synthetic."""

import csv
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.odd_feeds import EdgeCaseFeedGenerator
from tests.support import create_feed_df, collect_sorted_rows, write_feeds
from tieout.operators import nested_reports as operators
from tieout.plans import nested_reports
from tieout.sources.schemas import SERVICE_REPLIES

EPOCH = datetime(1970, 1, 1)
RECEIVED = datetime(2025, 3, 28, tzinfo=UTC)
DEEP_NAME = 'Zoë "leaf" \\ ]} \n'


def make_reply_row(reply_id, categories, items, request=None):
    body = json.dumps({"categories": categories, "items": items})
    return (
        reply_id,
        RECEIVED,
        "holdings",
        "accounts",
        "e",
        200,
        json.dumps(request or {}),
        body,
    )


def category(category_id, value_type="decimal", **extra_fields):
    return {
        "id": category_id,
        "name": category_id.title(),
        "value_type": value_type,
        **extra_fields,
    }


def item(name, value=None, **extra_fields):
    return {
        "data": [
            {"category_id": "name", "value": name},
            {"category_id": "market-value", "value": value},
        ],
        **extra_fields,
    }


def read_sheet(output_dir, reply_id):
    (csv_path,) = Path(output_dir).glob(f"wide_reports/*/{reply_id}.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_wide_export_indents_names_and_follows_the_requested_order(
    spark, tmp_path, out
):
    categories = [
        category("market-value"),
        category("name", "string"),
        category("date", "date"),
    ]
    categories.append(category("secret", "string", options={"hidden": True}))
    total = item(
        "Total",
        30,
        items=[item('Equity, "A"', 20), item("Sold", 0)],
        benchmarks=[item("Index", 25)],
    )
    total["data"] += [
        {"category_id": "date", "value": 1706659200000},
        {"category_id": "secret", "value": 1},
    ]
    request = {
        "metrics": {"selected": [{"slug": "market-value"}]},
        "display_data": {"hide_empty_rows": True},
    }
    data = write_feeds(
        tmp_path,
        service_replies=[
            make_reply_row(1, categories, [total], request),
            make_reply_row(2, categories[:2], []),
        ],
    )

    exported_df = nested_reports.export_wide_reports(
        spark, data, hide_empty_rows=True, output_dir=out
    )

    assert collect_sorted_rows(
        exported_df, "reply_id", "column_count", "row_count"
    ) == [(1, 4, 3), (2, 2, 0)]
    assert read_sheet(out, 1) == [
        ["Name 1", "Name 2", "Date", "Market-Value"],
        ["Total", "", "2024-01-31 00:00:00", "30"],
        ["", 'Equity, "A"', "", "20"],
        ["Index", "", "", "25"],
    ]
    assert read_sheet(out, 2) == [["Market-Value", "Name 1"]]


def test_wide_export_matches_recursive_traversal_of_edge_case_reports(
    spark, tmp_path, out
):
    generator = EdgeCaseFeedGenerator(seed=2)
    reports = [
        (
            [category("name"), *[generator.category(1) for _ in range(5)]],
            [generator.item(1), generator.item(1)],
        )
        for _ in range(25)
    ]
    data = write_feeds(
        tmp_path,
        service_replies=[
            make_reply_row(reply_id, *report) for reply_id, report in enumerate(reports)
        ],
    )
    nested_reports.export_wide_reports(spark, data, output_dir=out)

    def iter_visible_ids(categories):
        for node in categories or []:
            if not (node.get("options") or {}).get("hidden"):
                yield from [node["id"], *iter_visible_ids(node.get("categories"))]

    def walk_items(items, depth=1, is_benchmark=False):
        for node in items or []:
            yield depth, is_benchmark, {
                cell["category_id"]: cell.get("value") for cell in node["data"]
            }
            yield from walk_items(node.get("items"), depth + 1, is_benchmark)
            yield from walk_items(node.get("benchmarks"), depth, True)

    def field_matches(field, category_id, value):
        if isinstance(value, int) and category_id.lower() == "date":
            return datetime.fromisoformat(field) == EPOCH + timedelta(
                milliseconds=value
            )
        return (
            float(field) == value
            if isinstance(value, (int, float))
            else field == (value or "")
        )

    for reply_id, (categories, items) in enumerate(reports):
        levels = range(
            1,
            1
            + max(
                depth
                for depth, is_benchmark, _ in walk_items(items)
                if not is_benchmark
            ),
        )
        columns = [
            (category_id, level)
            for category_id in iter_visible_ids(categories)
            for level in (levels if category_id == "name" else [None])
        ]
        for fields, (depth, _, cells) in zip(
            read_sheet(out, reply_id)[1:], walk_items(items), strict=True
        ):
            for field, (category_id, level) in zip(fields, columns, strict=True):
                assert field_matches(
                    field,
                    category_id,
                    cells.get(category_id) if level in (None, depth) else None,
                )


def make_deeply_nested_body(levels):
    """Build a nested report body by string concatenation, since Python's JSON encoder cannot handle this depth."""
    group = json.dumps(item("group", 7))[:-1]
    column = json.dumps(category("group"))[:-1]
    items = (
        f'{group}, "items" : [' * (levels - 1)
        + json.dumps(item(DEEP_NAME, "7"))
        + "]}" * (levels - 1)
    )
    columns = (
        f'{column}, "categories": [' * (levels - 1)
        + json.dumps(category("market-value"))
        + "]}" * (levels - 1)
    )
    return f'{{"categories": [{json.dumps(category("name"))}, {columns}], "items": [{items}]}}'


@pytest.mark.parametrize("levels", [300, 499, 600, 950])
def test_deeply_nested_reports_are_fully_flattened(spark, levels):
    replies_df = create_feed_df(
        spark,
        SERVICE_REPLIES,
        [(*make_reply_row(1, [], [])[:-1], make_deeply_nested_body(levels))],
    )
    flattened_rows = collect_sorted_rows(
        operators.flatten_items(replies_df), "row_no", "parent_row_no", "depth"
    )
    assert flattened_rows == [
        (row_no, row_no - 1 or None, row_no) for row_no in range(1, levels + 1)
    ]
    assert collect_sorted_rows(
        operators.extract_report_columns(replies_df), "depth", "category_id"
    )[-1] == (levels, "market-value")
    deepest_cells_df = operators.extract_report_cells(replies_df).where(
        f"row_no >= {levels - 1}"
    )
    actual = [
        cell[2:]
        for cell in collect_sorted_rows(
            deepest_cells_df, "row_no", "category_id", "value_number", "value_text"
        )
    ]
    assert actual == [(7, None), (None, "group"), (None, "7"), (None, DEEP_NAME)]


def test_malformed_deeply_nested_body_parses_to_null(spark):
    body = make_deeply_nested_body(600)
    malformed_bodies = [
        body[:-1],
        body[: len(body) // 2],
        f"{body}]",
        body.replace('"value": "7"', '"value" "7"'),
    ]
    replies_df = create_feed_df(
        spark,
        SERVICE_REPLIES,
        [
            (*make_reply_row(1, [], [])[:-1], malformed_body)
            for malformed_body in malformed_bodies
        ],
    )
    assert (
        collect_sorted_rows(operators.parse_replies(replies_df), "report")
        == [(None,)] * 4
    )


def test_cell_text_key_does_not_override_value(spark):
    cells = [
        {"category_id": "a", "value": 5, "text": "five"},
        {"category_id": "b", "value": "real", "text": "other"},
    ]
    replies_df = create_feed_df(
        spark,
        SERVICE_REPLIES,
        [make_reply_row(1, [category("a"), category("b")], [{"data": cells}])],
    )
    assert collect_sorted_rows(
        operators.extract_report_cells(replies_df), "value_number", "value_text"
    ) == [(5, None), (None, "real")]


def test_multi_megabyte_report_is_fully_flattened(spark):
    groups = [item("group", 0, items=[item("leaf", 1)] * 9) for _ in range(3000)]
    replies_df = create_feed_df(
        spark, SERVICE_REPLIES, [make_reply_row(1, [category("market-value")], groups)]
    )
    actual = collect_sorted_rows(
        operators.build_holdings_table(replies_df).selectExpr(
            "max(row_no)", "sum(market_value)"
        )
    )
    assert actual == [(30_000, 27_000)]


def test_subtotal_check_sums_leaves_and_excludes_groups_and_benchmarks(spark):
    mismatched_group = item(
        "Wrong", 100, items=[item("a", 4), item("b", None), item("c", "12.5")]
    )
    total = item(
        "Total",
        11,
        items=[mismatched_group, item("d", 6, benchmarks=[item("Index", 999)])],
    )
    replies_df = create_feed_df(
        spark,
        SERVICE_REPLIES,
        [make_reply_row(1, [category("market-value")], [total, item("Alone", 3)])],
    )
    assert collect_sorted_rows(operators.find_subtotal_breaks(replies_df)) == [
        (1, 2, 2, 3, 100, 4, 96)
    ]
