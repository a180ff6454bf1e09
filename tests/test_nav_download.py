"""Tests for NAV downloads, using a fake reporting service that returns synthetic responses."""

import json
import uuid
from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tests.support import read_report_rows, collect_sorted_rows
from tieout import FeedError
from tieout.operators.entities import deduplicate_entities
from tieout.plans import nav_comparison, nav_download
from tieout.settings import REPORT_CURRENCY
from tieout.sources.nav_store import STORE_FOLDER, NavStore
from tieout.sources.service import LiveService

KEYS = ["001", "slow", "flaky", "stuck", "down", "empty", "cut", "new"]
STORABLE_KEYS = ["001", "flaky", "new", "slow"]
REPORT_DATE = date(2025, 6, 30)

ingest = partial(nav_download.ingest_nav_history, report_date=REPORT_DATE)


class FakeService:
    """Fake reporting service that records each call as a file, since its transport runs in executor processes."""

    def __init__(self, spark, call_log_dir: Path):
        self.spark = spark
        self.folder = call_log_dir

    def calls(self) -> Counter:
        return Counter(path.stem for path in self.folder.iterdir())

    def connect(
        self, down=("down",), keys=KEYS, dies_after=None, more_columns=None
    ) -> LiveService:
        call_log_dir = self.folder

        def transport(endpoint, level, request_json):
            request = json.loads(request_json)
            is_listing = endpoint == "entities"
            request_key = (
                f"page{request['offset']}"
                if is_listing
                else request["control"]["selected_entities"][level][0]
            )
            (call_log_dir / f"{request_key}.{uuid.uuid4().hex}").touch()
            attempt = len(list(call_log_dir.glob(f"{request_key}.*")))
            if dies_after and len(list(call_log_dir.iterdir())) > dies_after:
                raise KeyboardInterrupt("power cut")
            if request_key in down or (request_key, attempt) == ("page3", 1):
                return 502, "upstream unavailable"
            if is_listing:
                page = [
                    {"firm_provided_key": key, "entity_id": key}
                    for key in keys[request["offset"] :][: request["limit"]]
                ]
                return 200, json.dumps(
                    {"count": len(keys) if request["offset"] else 5, "results": page}
                )
            if (request_key, attempt) == ("flaky", 1) or request_key == "unreachable":
                raise ConnectionError("reset")
            if request_key == "stuck" or (request_key == "slow" and attempt < 3):
                return 202, None
            values = {"gain": len(request_key), **(more_columns or {})}
            cells = [
                {"category_id": category_id, "value": value}
                for category_id, value in values.items()
            ]
            categories = [
                {"id": category_id, "value_type": "decimal"} for category_id in values
            ]
            report = json.dumps(
                {
                    "categories": categories,
                    "items": [] if request_key == "new" else [{"data": cells}],
                }
            )
            return 200, {"empty": "{}", "cut": report[:-1]}.get(request_key, report)

        return LiveService(
            self.spark,
            transport,
            ["clients"],
            page_size=3,
            connections=2,
            max_tries=4,
            first_pause_seconds=0,
        )


@pytest.fixture
def fake(spark, tmp_path_factory):
    return FakeService(spark, tmp_path_factory.mktemp("calls"))


def test_listing_paginates_as_total_count_grows_and_is_cached_across_runs(
    spark, fake, out
):
    for _ in range(2):
        entities_df = nav_download.list_entities(
            spark, "", service=fake.connect(), output_dir=out
        )
        assert [
            key
            for *_, key in collect_sorted_rows(
                entities_df, "page_offset", "page_place", "entity_key"
            )
        ] == KEYS
        assert fake.calls() == {"page0": 1, "page3": 2, "page6": 1}


def test_incomplete_listing_is_not_saved(spark, fake, out):
    with pytest.raises(FeedError, match="1 pages of its list of clients"):
        nav_download.list_entities(
            spark, "", service=fake.connect(down=["page3"]), output_dir=out
        )
    assert not Path(out).exists()


def test_fetch_records_outcome_per_entity(spark, fake):
    outcomes_df = nav_download.fetch_entity_reports(
        spark, "", service=fake.connect(), report_date=REPORT_DATE
    )
    assert collect_sorted_rows(outcomes_df, "entity_key", "tries", "outcome") == [
        ("001", 1, "ok"),
        ("cut", 1, "unreadable"),
        ("down", 1, "failed"),
        ("empty", 1, "empty"),
        ("flaky", 2, "ok"),
        ("new", 1, "ok"),
        ("slow", 3, "ok"),
        ("stuck", 4, "not_ready"),
    ]


def test_rerun_requests_only_entities_that_are_not_stored(spark, fake, out):
    allow_list_df = spark.sql(
        "select 'clients' as entity_level, explode(array('001', 'new', 'down')) as entity_key"
    )
    first_run_df = ingest(
        spark, "", service=fake.connect(), allow_list=allow_list_df, output_dir=out
    )
    assert collect_sorted_rows(first_run_df, "entity_key", "gain") == [("001", 3)]

    calls_before = fake.calls()
    ingest(spark, "", service=fake.connect(down=()), output_dir=out)
    assert set(fake.calls() - calls_before) == set(KEYS) - {"001", "new"}
    assert [row[0] for row in read_report_rows(f"{out}/concatenated_clients")] == [
        "Client ID",
        "001",
        "down",
        "flaky",
        "slow",
    ]


def test_replies_saved_before_a_crash_are_flattened_without_refetching(
    spark, fake, out
):
    store = NavStore(spark, out)
    service = fake.connect()
    entities_df = deduplicate_entities(store.listing(service))
    for _ in range(2):
        store.fetch(entities_df, service, REPORT_CURRENCY, REPORT_DATE)
    # Simulate an uncommitted write left behind by a crash.
    entities_df.write.parquet(f"{out}/histories/rev=000001")
    assert store.pending(entities_df).count() == len(KEYS)

    calls_before = fake.calls()
    store.download(entities_df, service, REPORT_CURRENCY, REPORT_DATE)
    assert set(fake.calls() - calls_before) == set(KEYS) - set(STORABLE_KEYS)
    assert collect_sorted_rows(store.inventory(), "entity_key", "rows_stored") == [
        (key, int(key != "new")) for key in STORABLE_KEYS
    ]


def test_downloads_from_two_environments_can_be_compared(spark, fake, tmp_path):
    for environment, failing_keys in {"production": (), "staging": ("down",)}.items():
        output_dir = f"{tmp_path}/nav_history/{environment}"
        ingest(spark, "", service=fake.connect(failing_keys), output_dir=output_dir)
    actual = collect_sorted_rows(nav_comparison.skipped_nav_files(spark, str(tmp_path)))
    assert actual == [("clients", "down.csv", "no_target", 1, 0)]
    assert collect_sorted_rows(
        nav_comparison.version_breaks(spark, str(tmp_path)), "entity_key", "gain_diff"
    ) == [("down", -4)]


def test_interrupted_download_resumes_after_completed_batches(spark, fake, out):
    keys = [f"key{i}" for i in range(24)]
    store = NavStore(spark, f"{out}/{STORE_FOLDER}")
    with pytest.raises(Exception, match="power cut"):
        ingest(
            spark,
            "",
            service=fake.connect(keys=keys, dies_after=9 + 20),
            output_dir=out,
        )
    stored_keys = {
        key for (key,) in collect_sorted_rows(store.inventory(), "entity_key")
    }
    calls_before = fake.calls()
    assert len(keys) / 4 <= len(stored_keys) < len(keys)

    ingest(
        spark,
        "",
        service=replace(fake.connect(keys=keys), connections=8),
        output_dir=out,
    )
    assert fake.calls() - calls_before == Counter(set(keys) - stored_keys)
    entity_runs = collect_sorted_rows(store.inventory(), "entity_key", "stored_in_run")
    assert entity_runs == sorted((key, 1 if key in stored_keys else 2) for key in keys)


def test_stuck_entities_are_deferred_until_others_are_fetched_and_stored(
    spark, fake, out
):
    keys = ["stuck", "unreachable", "slow", *"abcdef"]
    service = replace(fake.connect(keys=keys), connections=16, quick_tries=2)
    ingest(spark, "", service=service, output_dir=out)
    outcomes = collect_sorted_rows(
        NavStore(spark, f"{out}/{STORE_FOLDER}").outcomes(),
        "slice",
        "entity_key",
        "tries",
        "outcome",
    )
    assert outcomes[:6] == [(1, key, 1, "ok") for key in "abcdef"]
    assert outcomes[9:] == [
        (2, "slow", 3, "ok"),
        (2, "stuck", 4, "not_ready"),
        (2, "unreachable", 4, "failed"),
    ]


def test_single_connection_requests_every_entity_before_retrying(spark, fake):
    service = replace(
        fake.connect(keys=["stuck", "slow", *"abcdef"]),
        connections=1,
        first_pause_seconds=0.05,
    )
    nav_download.fetch_entity_reports(
        spark, "", service=service, report_date=REPORT_DATE
    )
    call_files = sorted(
        fake.folder.glob("[!p]*"), key=lambda path: path.stat().st_mtime_ns
    )
    assert len({path.stem for path in call_files[:8]}) == 8


def test_live_download_requires_report_date_matching_existing_output(spark, fake, out):
    with pytest.raises(ValueError, match="needs a report_date"):
        nav_download.ingest_nav_history(
            spark, "", service=fake.connect(), output_dir=out
        )
    assert not fake.calls()
    ingest(spark, "", service=fake.connect(keys=["a"]), output_dir=out)
    with pytest.raises(FeedError, match="holds reports in CAD for 2025-06-30"):
        ingest(
            spark,
            "",
            service=fake.connect(),
            report_date=date(2025, 7, 31),
            output_dir=out,
        )


def test_all_base_report_columns_are_preserved_and_compared(spark, fake, tmp_path):
    comparison_df = nav_download.download_and_compare_nav(
        spark,
        "",
        levels=["clients"],
        report_date=REPORT_DATE,
        base_service=fake.connect(
            keys=["a"], more_columns={"income.net": 5, "total-return": 0.01}
        ),
        target_service=fake.connect(
            keys=["a"],
            more_columns={"income.net": "700", "total-return": 0.011, "new": 1},
        ),
        output_dir=f"{tmp_path}/nav_history",
    )
    actual = collect_sorted_rows(
        comparison_df, "measure", "value_base", "value_target", "reconciled"
    )
    assert actual == [
        ("gain", 1, 1, True),
        ("income.net", 5, 700, False),
        ("total-return", 0.01, 0.011, False),
    ]
    break_rows = read_report_rows(
        tmp_path / "nav_history/filtered_measures_base_target_clients"
    )
    assert [row[2] for row in break_rows] == ["Measure", "income.net", "total-return"]
    wide_df = nav_comparison.version_breaks(
        spark, str(tmp_path), base="base", target="target"
    )
    assert (
        collect_sorted_rows(wide_df, "`income.net_diff`") == [(695,)]
        and "new_diff" not in wide_df.columns
    )
