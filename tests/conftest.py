from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows, write_feeds
from tieout.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to catch results that depend on the session time zone.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output directory path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on only the given rows per feed and collects the sorted output."""
    return lambda job, **rows_by_feed: collect_sorted_rows(
        job(spark, write_feeds(tmp_path / "feeds", **rows_by_feed))
    )
