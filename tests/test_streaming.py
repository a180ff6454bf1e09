"""Tests for streaming jobs, applying each hand-built micro-batch twice to simulate replay after a crash."""

import json
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    concurrent_checks,
    create_feed_df,
    collect_sorted_rows,
    write_feeds,
)
from tieout.plans.catalog import JOBS
from tieout.sources.schemas import (
    BOOK_TRANSACTIONS,
    CUSTODIAN_LOTS,
    CUSTODIAN_TRANSACTIONS,
    SERVICE_REPLIES,
)
from tieout.streaming.nav import NavHistoryProcessor
from tieout.streaming.positions import BreakRegister, LotIngestion
from tieout.streaming.transactions import LatePostingMonitor, LoadAudit

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)


def march(day):
    return date(2025, 3, day)


def apply_batches_twice(job, batches):
    for batch_id, batch_df in enumerate(batches):
        for _ in range(2):
            job.apply(job.prepare(batch_df), batch_id)
    return job


def apply_feed_batches_twice(job, feed, *batches):
    return apply_batches_twice(
        job, [create_feed_df(job.spark, feed, rows) for rows in batches]
    )


def test_lots_are_ingested_exactly_once_and_late_lots_update_daily_totals(spark, out):
    first_batch = [
        (march(4), march(4), "A", "S", 0.1, 1, 1),
        (march(3), march(3), "A", None, float("nan")),
    ]
    second_batch = [(march(4), march(3), "B", "S", 0.2, 1, None)]
    job = apply_feed_batches_twice(
        LotIngestion(spark, out), CUSTODIAN_LOTS, first_batch, second_batch
    )
    assert collect_sorted_rows(job.control_totals()) == [
        (march(3), None, 1, 0, 0, 0),
        (march(4), "S", 2, 1, 0.3, 1),
    ]
    assert job.lots().count() == 3


def test_register_distinguishes_reopened_breaks_from_breaks_spanning_batches(
    spark, tmp_path, out
):
    break_days_by_account = {
        "spans": (4, 5),
        "spans and reopens": (4, 5, 7),
        "reopens": (3, 5, 6, 7),
        "late": (7,),
    }

    def make_lots(*days):
        return [
            (march(day), march(day), account, "S", 1)
            for account, break_days in break_days_by_account.items()
            for day in days
            if day in break_days
        ]

    job = apply_feed_batches_twice(
        BreakRegister(spark, out, write_feeds(tmp_path / "feeds")),
        CUSTODIAN_LOTS,
        make_lots(3, 4),
        make_lots(4, 5, 6, 7),
    )
    assert collect_sorted_rows(job.register().drop("security_id")) == [
        ("late", "open", 1, march(7), march(7), march(7), 1),
        ("reopens", "open", 2, march(3), march(5), march(7), 4),
        ("spans", "fixed", 1, march(4), march(4), march(5), 2),
        ("spans and reopens", "open", 2, march(4), march(7), march(7), 3),
    ]
    late_lots = collect_sorted_rows(job.late_lots(), "snapshot_date", "account_code")
    assert late_lots == [(march(4), "spans"), (march(4), "spans and reopens")]


def test_late_postings_are_detected_using_watermark_from_earlier_batches(spark, out):
    def make_posting(guid, **offset_before_noon):
        return {
            "snapshot_date": march(10),
            "transaction_guid": guid,
            "posted_at": NOON - timedelta(**offset_before_noon),
        }

    first_batch = [
        make_posting("newest", hours=0),
        make_posting("old but first", days=9),
    ]
    second_batch = [
        make_posting("just in time", hours=24),
        make_posting("late", hours=24, microseconds=1),
        {"snapshot_date": march(11)},
    ]
    job = apply_feed_batches_twice(
        LatePostingMonitor(spark, out),
        CUSTODIAN_TRANSACTIONS,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(job.late_rows(), "transaction_guid") == [("late",)]
    hours_before_noon = (NOON.timestamp() - F.unix_seconds("hour_start")) / 3600
    actual = collect_sorted_rows(
        job.hourly_counts().withColumn("hour_start", hours_before_noon)
    )
    assert actual == [(0, 1, 0), (24, 1, 0), (25, 0, 1), (216, 1, 0)]


@pytest.mark.parametrize("order", ["book first", "custodian first"])
def test_load_audit_is_independent_of_stream_arrival_order(spark, out, order):
    def make_events(loads=(), originals=()):
        book_rows = [
            (txn_id, march(day), "transactions.csv", origin_id)
            for txn_id, day, origin_id in loads
        ]
        custodian_rows = [(march(day), guid) for day, guid in originals]
        return LoadAudit.events(
            create_feed_df(spark, BOOK_TRANSACTIONS, book_rows),
            create_feed_df(spark, CUSTODIAN_TRANSACTIONS, custodian_rows),
        )

    book_batches = [
        make_events([(1, 8, "G-1"), (2, 8, "early-1"), (3, 8, None)]),
        make_events([(4, 9, "G-1"), (5, 9, "early-1")]),
    ]
    custodian_batches = [
        make_events(originals=[(3, "G"), (8, None)]),
        make_events(originals=[(9, "early")]),
    ]
    late_batch = make_events([(6, 7, "unknown-1"), (7, 7, "G-1")])
    audit = apply_batches_twice(
        LoadAudit(spark, out),
        [
            *(
                book_batches + custodian_batches
                if order == "book first"
                else custodian_batches + book_batches
            ),
            late_batch,
        ],
    )
    assert collect_sorted_rows(audit.alerts(), "transaction_id") == [(2,), (3,), (6,)]
    audit.close()
    audit.close()
    assert collect_sorted_rows(audit.alerts(), "transaction_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
    ]


def test_latest_report_replaces_nav_history_even_when_empty(spark, out):
    def make_reply(reply_id, entity_id, hour_offset, gains):
        # Build a synthetic service response.
        items = [
            {"data": [{"category_id": "gain", "value": gain}]} for gain in gains or []
        ]
        body = (
            "{}"
            if gains is None
            else json.dumps({"categories": [{"id": "gain"}], "items": items})
        )
        return (
            reply_id,
            NOON + timedelta(hours=hour_offset),
            "nav-history",
            "accounts",
            entity_id,
            200,
            "{}",
            body,
        )

    first_batch = [
        make_reply(1, "shrinks", 1, [1, 2]),
        make_reply(2, "emptied", 5, []),
        make_reply(3, None, 1, [3]),
    ]
    second_batch = [
        make_reply(4, "shrinks", 2, [4]),
        make_reply(5, "emptied", 1, [5]),
        make_reply(6, "shrinks", 9, None),
    ]
    job = apply_feed_batches_twice(
        NavHistoryProcessor(spark, out), SERVICE_REPLIES, first_batch, second_batch
    )
    assert collect_sorted_rows(job.history(), "entity_id", "reply_id", "gain") == [
        ("shrinks", 4, 4)
    ]
    assert collect_sorted_rows(job.quarantine(), "reply_id") == [(3,), (6,)]


@concurrent_checks
def outcomes(spark, job, data_dir):
    job_dir = Path(shutil.copytree(data_dir, f"{data_dir}-{job}"))
    for file in job_dir.glob("*.parquet"):
        (job_dir / "inbox" / file.stem).mkdir(parents=True)
        shutil.copy(file, job_dir / "inbox" / file.stem)
    first_run_df, second_run_df = (
        JOBS[job](spark, str(job_dir), output_dir=str(job_dir / "out"))
        for _ in range(2)
    )
    assert not first_run_df.isEmpty()
    assert_same_table(second_run_df, first_run_df)


@pytest.mark.parametrize("data", ["odd"])
@pytest.mark.parametrize("job", [job for job in JOBS if job.startswith("stream_")])
def test_entry_point_processes_inbox_and_rerun_is_idempotent(outcomes, job, data):
    outcomes[job, data].result()
