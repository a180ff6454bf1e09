"""Compare NAV histories between two environments or two software versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.errors import FeedError
from tieout.functions.logic import all_of, any_of, first_matching_label
from tieout.functions.numbers import MONEY_PLACES, abs_diff, or_zero, within_tolerance
from tieout.functions.text import quoted
from tieout.operators.joins import anti_join, find_hot_keys, pair_up
from tieout.operators.nav_history import exclude_combined_files
from tieout.operators.nested_reports import get_category_id, nav_value
from tieout.sources.schemas import LEVEL_ID_HEADERS, NAV_HISTORY, NAV_MEASURES

COMPARISON_KEY = ["entity_level", "entity_key", "nav_date"]

# Histories start with an opening balance on this date, which may differ between environments.
OPENING_BALANCE_DATE = date(2020, 12, 31)

# Two versions must match to within a cent, and on returns to within a basis point.
VERSION_TOLERANCE = 0.01
VERSION_TOLERANCE_EXCEPTIONS = {"total_return": 0.0001}
_DOWNLOAD_TOLERANCES = {
    get_category_id(measure): limit
    for measure, limit in VERSION_TOLERANCE_EXCEPTIONS.items()
}

_MEASURE_RESULT_TYPE = "struct<measure: string, value_base: double, value_target: double, diff: double, reconciled: boolean>"


def _quoted_col(column: str) -> Column:
    return F.col(quoted(column))


def filter_by_level(df: DataFrame, level: str | None) -> DataFrame:
    """Filter to one entity level, or return all rows if ``level`` is None."""
    return df if level is None else df.where(F.col("entity_level") == level)


def filter_by_environment(nav: DataFrame, environment: str) -> DataFrame:
    """Filter to one environment, excluding rows from combined files."""
    return exclude_combined_files(nav).where(F.col("environment") == environment)


def level_id_header() -> Column:
    """Return the header name of the entity ID column for the row's entity level."""
    return first_matching_label(
        {
            header: F.col("entity_level") == level
            for level, header in LEVEL_ID_HEADERS.items()
        }
    )


def has_complete_header() -> Column:
    """Check that ``file_header`` contains the date, all measures and the ID column for the row's entity level."""

    def wrap_in_commas(text: Column) -> Column:
        return F.concat(F.lit(","), text, F.lit(","))

    required_headers = [level_id_header(), *map(F.lit, NAV_HISTORY.titles.values())]
    return all_of(
        wrap_in_commas(F.col("file_header")).contains(wrap_in_commas(header))
        for header in required_headers
    ).eqNullSafe(True)


def list_files(nav: DataFrame) -> DataFrame:
    """List the source files of a NAV table, each with its header and ``row_count``."""
    files = nav.groupBy("environment", "entity_level", "file_name", "file_header").agg(
        F.count("*").alias("row_count")
    )
    return files.withColumn("is_readable", F.lit(True))


def skipped_files(files: DataFrame, base: str, target: str) -> DataFrame:
    """Find entity files that cannot be compared: missing, unreadable or with an incomplete header on either side."""
    in_base = F.col("environment") == base
    in_target = F.col("environment") == target
    skip_reasons = {
        "no_target": ~F.bool_or(in_target),
        "no_base": ~F.bool_or(in_base),
        "bad_base_header": F.bool_or(in_base & ~F.col("is_complete")),
        "bad_target_header": F.bool_or(in_target & ~F.col("is_complete")),
        "unreadable_base": F.bool_or(in_base & ~F.col("is_readable")),
        "unreadable_target": F.bool_or(in_target & ~F.col("is_readable")),
    }
    return (
        exclude_combined_files(files)
        .where(in_base | in_target)
        .withColumn("is_complete", has_complete_header())
        .groupBy("entity_level", "file_name")
        .agg(
            first_matching_label(skip_reasons).alias("reason"),
            or_zero(F.sum(F.when(in_base, F.col("row_count")))).alias("base_rows"),
            or_zero(F.sum(F.when(in_target, F.col("row_count")))).alias("target_rows"),
        )
        .where("reason is not null")
    )


def align_measures(
    base: DataFrame, target: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Join both sides into ``_base`` and ``_target`` columns per measure, filling nulls and NaNs with 0."""
    left = base.select(
        *keys, *[_quoted_col(measure).alias(f"{measure}_base") for measure in measures]
    )
    right = target.select(
        *keys,
        *[_quoted_col(measure).alias(f"{measure}_target") for measure in measures],
    )
    joined = pair_up(left, right, keys, find_hot_keys(left, right, keys))
    value_columns = map(quoted, joined.columns[len(keys) :])
    return joined.selectExpr(
        *keys,
        *[
            f"coalesce(nanvl({column}, null), 0) as {column}"
            for column in value_columns
        ],
    )


def compare_environments(
    nav: DataFrame,
    skipped_files: DataFrame,
    base: str,
    target: str,
    ignored_date: date = OPENING_BALANCE_DATE,
) -> DataFrame:
    """Compute each measure's absolute difference per entity and date, excluding files from ``skipped_files``."""
    comparable_nav = anti_join(
        nav.where(~F.col("nav_date").eqNullSafe(ignored_date)),
        skipped_files,
        ["file_name", "entity_level"],
    )
    join_keys = ["entity_key", "nav_date", "entity_level", "file_name"]
    aligned = align_measures(
        filter_by_environment(comparable_nav, base),
        filter_by_environment(comparable_nav, target),
        join_keys,
        NAV_MEASURES,
    )

    def build_diff_columns(measure: str) -> list[Column]:
        value_columns = F.col(f"{measure}_base"), F.col(f"{measure}_target")
        return [
            *value_columns,
            abs_diff(*value_columns, places=MONEY_PLACES).alias(f"{measure}_diff"),
        ]

    return aligned.select(
        *COMPARISON_KEY,
        *[column for measure in NAV_MEASURES for column in build_diff_columns(measure)],
    )


def environment_breaks(comparison: DataFrame, threshold: float = 1) -> DataFrame:
    """Return rows where any measure, including total return, differs by more than ``threshold``."""
    return comparison.where(
        any_of(F.col(f"{measure}_diff") > threshold for measure in NAV_MEASURES)
    )


def count_environment_breaks(comparison: DataFrame, threshold: float = 1) -> DataFrame:
    """Count the rows that differ by more than ``threshold``, per entity and measure."""
    break_counts = [
        F.count_if(F.col(f"{measure}_diff") > threshold).alias(f"{measure}_breaks")
        for measure in NAV_MEASURES
    ]
    return (
        comparison.where("entity_key is not null")
        .groupBy("entity_level", "entity_key")
        .agg(*break_counts)
    )


def _require_non_empty(base: DataFrame, target: DataFrame) -> None:
    """Raise ``FeedError`` if either side is empty, which means a download failed, not that every value changed."""
    for side, df in (("base", base), ("target", target)):
        if df.isEmpty():
            raise FeedError(f"The {side} has no NAV rows to compare.")


def drop_unused_measures(nav: DataFrame) -> DataFrame:
    """Drop all-null double columns that are not in the declared schema, such as another environment's measures."""
    extra_columns = [
        name
        for name, data_type in nav.dtypes
        if data_type == "double" and name not in NAV_HISTORY.columns
    ]
    non_null_counts = (
        nav.agg(*[F.count(_quoted_col(name)) for name in extra_columns]).first()
        if extra_columns
        else ()
    )
    return nav.drop(
        *[name for name, count in zip(extra_columns, non_null_counts) if not count]
    )


def compare_versions(
    base: DataFrame,
    target: DataFrame,
    level: str | None = None,
    tolerance: float = VERSION_TOLERANCE,
    tolerance_overrides: Mapping[str, float] = VERSION_TOLERANCE_EXCEPTIONS,
) -> DataFrame:
    """Compute target minus base and a reconciled flag for each double column in ``base``, optionally for one level.

    Measures missing from the target are treated as 0. Raises ``FeedError`` if either side is empty before the level filter.
    """
    _require_non_empty(base, target)
    measures = [column for column, data_type in base.dtypes if data_type == "double"]
    missing_measures = {
        measure: F.lit(0.0) for measure in measures if measure not in target.columns
    }
    sides = filter_by_level(base, level), filter_by_level(target, level).withColumns(
        missing_measures
    )
    aligned = align_measures(
        *sides, ["entity_key", "nav_date", "entity_level"], measures
    )

    def build_diff_columns(measure: str) -> list[Column]:
        base_value = _quoted_col(f"{measure}_base")
        target_value = _quoted_col(f"{measure}_target")
        is_reconciled = within_tolerance(
            target_value - base_value, tolerance_overrides.get(measure, tolerance)
        )
        return [
            base_value,
            target_value,
            (target_value - base_value).alias(f"{measure}_diff"),
            is_reconciled.alias(f"{measure}_reconciled"),
        ]

    return aligned.select(
        *COMPARISON_KEY,
        *[column for measure in measures for column in build_diff_columns(measure)],
    )


def compare_downloads(
    base: DataFrame, target: DataFrame, measures: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare two downloads like ``compare_versions``, returning one row per joined row and measure of its level.

    ``measures`` holds (entity level, category ID) pairs. Rows are joined before being exploded by measure.
    """
    _require_non_empty(base, target)
    aliases = {
        category_id: f"m{index}"
        for index, category_id in enumerate(
            sorted({measure_id for _, measure_id in measures})
        )
    }
    value_columns = [
        nav_value(category_id).alias(alias) for category_id, alias in aliases.items()
    ]
    sides = [df.select(*COMPARISON_KEY, *value_columns) for df in (base, target)]
    aligned = align_measures(*sides, COMPARISON_KEY, list(aliases.values()))

    def compare_measure(category_id: str, alias: str) -> Column:
        base_value = F.col(f"{alias}_base")
        target_value = F.col(f"{alias}_target")
        is_reconciled = within_tolerance(
            target_value - base_value,
            _DOWNLOAD_TOLERANCES.get(category_id, VERSION_TOLERANCE),
        )
        is_reported = F.col("entity_level").isin(
            [level for level, measure_id in measures if measure_id == category_id]
        )
        return F.when(
            is_reported,
            F.struct(
                F.lit(category_id),
                base_value,
                target_value,
                target_value - base_value,
                is_reconciled,
            ).cast(_MEASURE_RESULT_TYPE),
        )

    results = F.array_compact(F.array(*starmap(compare_measure, aliases.items()))).cast(
        f"array<{_MEASURE_RESULT_TYPE}>"
    )
    return aligned.select(*COMPARISON_KEY, F.inline(results))


def get_compared_measures(comparison: DataFrame) -> list[str]:
    """Return the names of the measures in a comparison."""
    return [
        column.removesuffix("_diff")
        for column in comparison.columns
        if column.endswith("_diff")
    ]


def version_breaks(comparison: DataFrame) -> DataFrame:
    """Return the ``compare_versions`` rows where any measure is out of tolerance."""
    return comparison.where(
        ~all_of(
            _quoted_col(f"{measure}_reconciled")
            for measure in get_compared_measures(comparison)
        )
    )


def summarize_drift_by_measure(comparison: DataFrame) -> DataFrame:
    """Summarize breaks per level, month and measure: count, magnitude and the entity with the largest difference."""

    def aggregate_drift(measure: str) -> Column:
        break_size = F.when(
            ~_quoted_col(f"{measure}_reconciled"), F.abs(_quoted_col(f"{measure}_diff"))
        )
        largest_break = F.min(
            F.when(
                break_size.isNotNull(),
                F.struct((-break_size).alias("rank"), "entity_key"),
            )
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("compared"),
            F.count(break_size).alias("breaks"),
            or_zero(F.sum(break_size)).alias("total_abs_diff"),
            or_zero(F.max(break_size)).alias("max_abs_diff"),
            largest_break["entity_key"].alias("worst_entity"),
        )

    return (
        comparison.where("entity_key is not null and nav_date is not null")
        .groupBy("entity_level", "nav_date")
        .agg(
            F.array(
                [
                    aggregate_drift(measure)
                    for measure in get_compared_measures(comparison)
                ]
            ).alias("drifts")
        )
        .select("entity_level", "nav_date", F.inline("drifts"))
    )
