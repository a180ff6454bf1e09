"""Tests for NAV history and nested report jobs, using synthetic inputs and hand-calculated expected results."""

import json
from datetime import UTC, date, datetime

import pytest

from tieout.plans import nav_checks, nav_comparison, nav_download, nested_reports
from tieout.sources.schemas import NAV_HISTORY, NAV_MEASURES

HEADER = ",".join(["Account ID", *NAV_HISTORY.titles.values()])


def month(month_number):
    return date(2024, month_number, 28)


def make_nav_row(
    entity_key,
    nav_date,
    environment="production",
    level="accounts",
    file_name=None,
    **measures,
):
    file_metadata = {
        "environment": environment,
        "entity_level": level,
        "file_name": file_name or f"{entity_key}.csv",
    }
    return (
        file_metadata
        | {"file_header": HEADER, "entity_key": entity_key, "nav_date": nav_date}
        | measures
    )


def listing(**entities_by_level):
    def serialize_page(entities):
        return json.dumps(
            {
                "results": [
                    {"firm_provided_key": key, "entity_id": entity_id}
                    for key, entity_id in entities
                ]
            }
        )

    levels = enumerate(entities_by_level.items())
    return [
        (
            n,
            None,
            "entities",
            level,
            None,
            200,
            '{"offset": 0}',
            serialize_page(entities),
        )
        for n, (level, entities) in levels
    ]


def report(categories, items, request=None, reply_id=1):
    body = json.dumps({"categories": categories, "items": items})
    return (
        reply_id,
        None,
        "holdings",
        "accounts",
        "e",
        200,
        json.dumps(request or {}),
        body,
    )


def item(*cells, **children):
    return {
        "data": [
            {"category_id": category_id, "value": value} for category_id, value in cells
        ],
        **children,
    }


def test_build_report_requests(run):
    request_template = (
        '{"options":{"time_series":"monthly","single_result":true,"date_range":{"value":"since_inception",'
        '"label":"Since Inception"}},"control":{"selected_entities":%s},"settings":{"currency":"CAD","date":'
        '{"date":"2025-03-28","value":"specificDate"}},"groups":{"selected":[]},"metrics":{"selected":[]}}'
    )
    replies = listing(
        accounts=[("A", "1"), ("B", "1"), ("C", None)], clients=[(None, 'c"2')]
    )
    assert run(nav_download.build_report_requests, service_replies=replies) == [
        ("accounts", "1", request_template % '{"accounts_or_positions":[["1"]]}'),
        ("clients", 'c"2', request_template % r'{"clients":["c\"2"]}'),
    ]


def test_pending_entities(run):
    replies = listing(
        accounts=[("007", "1"), ("7", "2"), ("done", "3")],
        clients=[("done", "4"), (None, "5")],
    )
    existing_rows = [
        make_nav_row("007", None),
        make_nav_row("done", None),
        make_nav_row(None, None, "staging", file_name="done.csv"),
    ]
    actual = run(
        nav_download.pending_entities,
        service_replies=replies,
        nav_history=existing_rows,
    )
    assert actual == [("accounts", "007", "1"), ("clients", "done", "4")]


def test_unpivot_nav_measures(run):
    rows = [
        *[make_nav_row(None, month(1), gain=5, fees=float("nan"))] * 2,
        make_nav_row("A", month(1), file_name="concatenated.csv"),
    ]
    expected_per_row = [
        (
            "production",
            "accounts",
            None,
            month(1),
            measure,
            5 if measure == "gain" else None,
        )
        for measure in NAV_MEASURES
    ]
    assert run(nav_checks.unpivot_nav_measures, nav_history=rows) == sorted(
        expected_per_row * 2
    )


def test_environment_break_counts(run):
    gains = {month(1): 1, month(2): 1.0001, None: 5, date(2020, 12, 31): 5}
    rows = [make_nav_row("A", day, gain=gain) for day, gain in gains.items()] + [
        make_nav_row("A", month(3), "staging", fees=-2)
    ] * 2
    rows += [
        make_nav_row(key, month(1), environment)
        for key in ("clean", None)
        for environment in ("production", "staging")
    ]
    actual = run(
        nav_comparison.environment_break_counts,
        nav_history=[*rows, make_nav_row("one-sided", month(1), gain=9)],
    )
    assert actual == [
        ("accounts", "A", 0, 0, 2, 2, 0, 0, 0),
        ("accounts", "clean", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_version_drift_by_measure(run):
    gains = {"a": 3, "B": -3, "C": 0.01, "D": 0.009, None: 99}
    rows = [
        make_nav_row(key, month(1), "staging", gain=gain) for key, gain in gains.items()
    ] + [make_nav_row("a", None, gain=99)]
    actual = {
        row[2]: row[3:]
        for row in run(nav_comparison.version_drift_by_measure, nav_history=rows)
    }
    assert actual == dict.fromkeys(NAV_MEASURES, (4, 0, 0, 0, None)) | {
        "gain": (4, 3, pytest.approx(6.01), 3, "B")
    }


def test_nav_roll_forward_check(run):
    market_values = {1: 100, 2: 116, 3: 132.0001, 5: 999, 6: None, 7: 5}
    rows = [
        make_nav_row("A", month(n), market_value_eop=value, net_additions=10, gain=5)
        for n, value in market_values.items()
    ]
    actual = run(nav_checks.nav_roll_forward_check, nav_history=rows)
    assert actual == [("production", "accounts", "A", month(3), 116, 132.0001, 1.0001)]


def test_nav_hierarchy_check(run):
    market_values = {
        ("accounts", "A"): 10,
        ("accounts", "B"): 5,
        ("clients", "C1"): 16,
        ("clients", "C2"): 11.0001,
    }
    market_values |= {("households", "H"): 15, ("households", "empty"): 2}
    rows = [
        make_nav_row(key, month(1), level=level, market_value_eop=value)
        for (level, key), value in market_values.items()
    ]
    actual = run(
        nav_checks.nav_hierarchy_check,
        nav_history=[
            *rows,
            make_nav_row("A", month(1), "staging", market_value_eop=99),
        ],
        custodian_accounts=[
            (month(1), pair[0], None, None, pair[1:])
            for pair in ("AC1", "AC2", "BC1", "BC1")
        ],
        custodian_clients=[(month(1), client, "H") for client in ("C1", "C2")],
    )
    assert [(row[2], *row[4:]) for row in actual] == [
        ("C1", 16, 15, 2, 1, False),
        ("C2", 11.0001, 10, 1, 1.0001, True),
        ("H", 15, 15, 2, 0, False),
        ("empty", 2, 0, 0, 2, True),
    ]


def test_linked_return_gap(run):
    returns = {1: (0.5, 0.5), 2: (9, None), 4: (1, -2), 5: (-1, 1)}
    env_returns = [
        (n, zip(("production", "staging"), pair)) for n, pair in returns.items()
    ]
    rows = [
        make_nav_row("A", month(n), environment, total_return=value)
        for n, pairs in env_returns
        for environment, value in pairs
    ]
    assert [row[2:] for row in run(nav_checks.linked_return_gap, nav_history=rows)] == [
        (month(1), 1, pytest.approx(1.5), pytest.approx(1.5), None),
        (month(4), 2, pytest.approx(3), pytest.approx(-1.5), month(4)),
        (month(5), 3, 0, pytest.approx(-3), month(4)),
    ]


def test_nav_return_outliers(run):
    # An error at the mean peer return raises the regression intercept by 1/7 of the error and leaves the slope unchanged.
    peer_returns = {n: n / 100 for n in range(1, 8)}
    returns = {
        "twin 1": peer_returns,
        "twin 2": peer_returns,
        "odd": {n: 2 * peer + 0.7 * (n == 4) for n, peer in peer_returns.items()},
    }
    returns["short"] = dict(list(peer_returns.items())[:5])
    rows = [
        make_nav_row(key, month(n), total_return=value)
        for key, series in returns.items()
        for n, value in series.items()
    ]
    actual = run(nav_checks.nav_return_outliers, nav_history=rows)
    assert [row[0] for row in actual] == ["odd"] * 7 + ["twin 1"] * 7 + ["twin 2"] * 7
    (outlier,) = [row for row in actual if row[-1]]
    assert outlier[:2] == ("odd", month(4)) and outlier[2:6] == pytest.approx(
        (0.78, 0.1, 2, 0.18)
    )


def test_order_report_columns(run):
    period_id = "x-custom-period|from_2024-01-31_to_2024-02-29"
    categories = [
        {"id": "late", "categories": [{"id": "child"}]},
        {"id": period_id},
        {"id": "tied"},
        {"id": "unasked"},
    ]
    date_range = {"start_date": " 20240131", "end_date": "2024-02-29"}
    selected_metrics = [
        {"slug": "late", "order": -5},
        {"slug": "tied", "order": 0},
        {"slug": "child", "order": -9},
    ]
    selected_metrics += [
        {"slug": "x-custom-period", "date_range": date_range},
        {"slug": "late", "order": 2},
    ]
    replies = [report(categories, [], {"metrics": {"selected": selected_metrics}})]
    assert run(nested_reports.order_report_columns, service_replies=replies) == [
        (1, 1, "late", 4, True),
        (1, 2, "child", 5, True),
        (1, 3, period_id, 2, True),
        (1, 4, "tied", 3, True),
        (1, 5, "unasked", 1, False),
    ]


def test_report_cells(run):
    hidden_category = {
        "id": "top",
        "options": {"hidden": True},
        "categories": [{"id": "low"}],
    }
    categories = [{"id": "DATE"}, {"id": "a"}, hidden_category]
    items = [item(("DATE", 86_400_000), ("a", 1), ("a", None), ("low", 1), ("A", 1))]
    items += [item(("DATE", 5.0), ("a", "12.5"))]
    first_cell, *other_cells = run(
        nested_reports.report_cells, service_replies=[report(categories, items)]
    )
    assert first_cell[:5] == (1, 1, "DATE", None, None) and first_cell[5].astimezone(
        UTC
    ) == datetime(1970, 1, 2, tzinfo=UTC)
    assert other_cells == [
        (1, 1, "a", None, None, None),
        (1, 2, "DATE", 5, None, None),
        (1, 2, "a", None, "12.5", None),
    ]


def test_report_name_levels(run):
    benchmark = item(("name", "Index"), items=[item(("name", "Too deep"))])
    items = [item(("name", "Total"), items=[item(("name", 7), benchmarks=[benchmark])])]
    replies = [
        report([{"id": "a"}, {"id": "name"}], items),
        report([{"id": "a"}], items, reply_id=2),
    ]
    assert run(nested_reports.report_name_levels, service_replies=replies) == [
        (1, 1, 2, ["Total", None]),
        (1, 2, 2, [None, None]),
        (1, 3, 2, [None, "Index"]),
        (1, 4, 2, [None, None]),
    ]


def test_hide_empty_items(run):
    string_category = {
        "id": "label",
        "value_type": "string",
        "categories": [{"id": "nested", "value_type": "decimal"}],
    }
    numeric_category = {"id": "n", "value_type": "integer", "options": {"hidden": True}}
    items = [
        item(("n", 0), items=[item(("n", "0"))]),
        item(("n", 1), ("n", ""), ("nested", 1)),
        item(("n", -1)),
    ]
    hide_empty_request = {"display_data": {"hide_empty_rows": True}}
    replies = [
        report([string_category, numeric_category], items, hide_empty_request),
        report([string_category], items, hide_empty_request, 2),
    ]
    replies += [report([numeric_category], items, None, 3)]
    actual = run(nested_reports.hide_empty_items, service_replies=replies)
    assert actual[:2] == [(1, 2, 2, 1), (1, 4, 1, 2)]
    assert actual[2:] == [
        (reply_id, row, 2 if row == 2 else 1, row)
        for reply_id in (2, 3)
        for row in range(1, 5)
    ]
