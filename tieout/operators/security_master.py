"""Build the security master as an SCD Type 2 history from the custodian's daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.series import find_consecutive_runs

_ATTRIBUTES = ["security_name", "symbol", "security_type_code"]

SECURITY_VERSIONS_SCHEMA = "security_id string, valid_from date, valid_to date, security_name string, symbol string, security_type_code string"


def deduplicate_daily_records(securities: DataFrame) -> DataFrame:
    """Keep one record per security and day, choosing the first in attribute order with nulls last."""
    nulls_last = [
        field
        for name in _ATTRIBUTES
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]
    return (
        securities.where("security_id is not null")
        .groupBy("security_id", "snapshot_date")
        .agg(F.min(F.struct(*nulls_last)).alias("record"))
        .select(
            "security_id", "snapshot_date", *[f"record.{name}" for name in _ATTRIBUTES]
        )
    )


def merge_scd2_versions(
    open_versions: DataFrame,
    last_merged_day: date | None,
    securities: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Extend or close the versions that were open on ``last_merged_day`` and add new versions from later days.

    Each open version is treated as an extra daily record that keeps its original ``valid_from``, so the
    initial load and the nightly incremental merge share the same logic: finding runs of identical records.
    """
    carried_forward = open_versions.withColumn(
        "snapshot_date", F.lit(last_merged_day).cast("date")
    )
    records = deduplicate_daily_records(
        securities.where(F.col("snapshot_date").isin(*days))
    )
    records = records.withColumn("valid_from", F.col("snapshot_date"))
    runs = find_consecutive_runs(
        records.union(carried_forward.select(records.columns)),
        ["security_id", *_ATTRIBUTES],
        [last_merged_day, *days] if last_merged_day else days,
        F.min("valid_from").alias("valid_from"),
    )
    return runs.select(
        "security_id", "valid_from", F.col("day_after").alias("valid_to"), *_ATTRIBUTES
    )
