"""Normalize an external system's reconciliation results and compare them with ours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import first_matching_label
from tieout.functions.securities import classify_security
from tieout.functions.text import matches_text_filters, quoted
from tieout.operators.joins import lookup
from tieout.operators.positions import HOLDING_KEY, METRICS, drop_null_holding_keys

# Paths containing one of these tags hold data from earlier days or extracts of the full file.
EXCLUDED_FILE_TAGS = ("archive", "breaking", "exception")


def normalize_external_results(
    files: DataFrame, exclude: Sequence[str] = EXCLUDED_FILE_TAGS
) -> DataFrame:
    """Select the rows of the first ``file_path`` with no excluded tag and map them to this library's schema.

    All ``<metric>_reconciled`` flags are kept. The ``mv`` metric is the clean market value.
    """
    (first_path,) = (
        files.where(matches_text_filters(F.col("file_path"), (), exclude))
        .agg(F.min("file_path"))
        .first()
    )
    flag_columns = [
        column for column in files.columns if column.endswith("_reconciled")
    ]
    results = files.where(F.col("file_path") == first_path).select(
        F.col("account").alias("account_id"),
        F.col("instrument").alias("security_id"),
        F.col("book_mv_clean").alias("mv_book"),
        F.col("custodian_mv_clean").alias("mv_custodian"),
        *[F.col(quoted(flag)).cast("boolean").alias(flag) for flag in flag_columns],
    )
    return results.withColumn("mv_reconciled", F.col("mv_clean_reconciled"))


def with_category(results: DataFrame, securities: DataFrame) -> DataFrame:
    """Add ``category`` from the security master. Rows fan out only if a security has multiple distinct types."""
    security_types = securities.select("security_id", "security_type_code").distinct()
    joined = lookup(results, security_types, ["security_id"], nulls_match=True)
    return joined.withColumn(
        "category", classify_security(F.col("security_type_code"))
    ).drop("security_type_code")


def find_recon_disagreements(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Return the holdings and metrics that exactly one side reports as a break.

    The sides are unioned and aggregated once instead of joined, so duplicate rows cause no fan-out.
    """

    def aggregate_status(side: str, metric: str) -> Column:
        is_side = F.col("side") == side
        all_reconciled = F.bool_and(F.when(is_side, F.col(f"{metric}_reconciled")))
        status_conditions = {
            "absent": ~F.bool_or(is_side),
            "broken": ~all_reconciled,
            "reconciled": all_reconciled,
        }
        return first_matching_label(status_conditions, "unjudged").alias(
            f"{side}_verdict"
        )

    flag_columns = [f"{metric}_reconciled" for metric in METRICS]
    sides = {"own": internal, "external": external}
    internal_flags, external_flags = (
        df.select(*HOLDING_KEY, *flag_columns, F.lit(side).alias("side"))
        for side, df in sides.items()
    )
    statuses = [
        F.struct(
            F.lit(metric).alias("metric"),
            *[aggregate_status(side, metric) for side in sides],
        )
        for metric in METRICS
    ]
    return (
        drop_null_holding_keys(internal_flags.union(external_flags))
        .groupBy(*HOLDING_KEY)
        .agg(F.array(statuses).alias("judged"))
        .select(*HOLDING_KEY, F.inline("judged"))
        .where("(own_verdict = 'broken') != (external_verdict = 'broken')")
    )
