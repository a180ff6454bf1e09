"""Collapse exact duplicates into one graph node, so near-duplicate search processes a single row per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Duplicate groups with only null ids get a surrogate id from this value upward, above the ids in use.
_MIN_SURROGATE_ID = 2**63 - 2**56


def collapse_duplicates(
    df: DataFrame, key: str, id_column: str, *shared_columns: str
) -> DataFrame:
    """Return one row per key with the minimum id as ``node``, the row count as ``members``, and the shared columns."""
    surrogate_id = (
        F.pmod(F.xxhash64(key), F.lit(2**63 - _MIN_SURROGATE_ID)) + _MIN_SURROGATE_ID
    )
    return df.groupBy(key).agg(
        F.coalesce(F.min(id_column), surrogate_id).alias("node"),
        F.count("*").alias("members"),
        *[F.first(column).alias(column) for column in shared_columns],
    )


def is_representative(id_column: str) -> Column:
    """Return whether the row is the representative of its component, as identified by ``component_id``."""
    is_surrogate_root = (F.col("node") == F.col("component_id")) & (
        F.col("node") >= _MIN_SURROGATE_ID
    )
    return F.coalesce(
        F.col(id_column) == F.col("component_id"), is_surrogate_root, F.lit(True)
    )
