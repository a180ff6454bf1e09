"""Skew-safe DataFrame helpers shared by several operators. None of them sends a large group to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.components import connected_components
from tieout.storage.scratch import materialize

# A group is large if it holds more than 1/N of all members, so fewer than N groups are ever broadcast.
_MAX_BROADCAST_GROUPS = 10_000


def join_groups(df: DataFrame, groups: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Join each row to its group. ``groups`` has one row per key, including null, with a ``members`` count.

    The few large groups are broadcast. To avoid skew, their rows then go through the join with the other groups
    using a hash of ``salt_col`` as the join key, which spreads them across tasks.
    """
    value_cols = [column for column in groups.columns if column != key]
    large_groups = groups.where(
        F.col("members") * _MAX_BROADCAST_GROUPS > groups.agg(F.sum("members")).scalar()
    )
    large_groups = large_groups.select(
        F.col(key).alias("_large_key"), F.struct(*value_cols).alias("_large")
    )
    all_groups = groups.select(
        F.col(key).alias("_other_key"), F.struct(*value_cols).alias("_other")
    )
    salted_key = F.xxhash64(salt_col).cast("string").cast(groups.schema[key].dataType)
    join_key = F.when(F.col("_large").isNull(), F.col(key)).otherwise(salted_key)
    return (
        df.select(F.struct("*").alias("_row"), key, salt_col)
        .join(
            F.broadcast(large_groups),
            F.col(key).eqNullSafe(F.col("_large_key")),
            "left",
        )
        .join(all_groups, join_key.eqNullSafe(F.col("_other_key")), "left")
        .select(
            "_row.*",
            *[F.coalesce("_large", "_other")[name].alias(name) for name in value_cols],
        )
    )


def exclusive_running_sum(
    value: Column | str, order_by: str, *partition_by: str
) -> Column:
    """Return the sum over the preceding rows of a window, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_partition_offsets(materialized_df: DataFrame, value: Column) -> DataFrame:
    """Add ``part_start``: the sum of ``value`` over all rows with a lower partition id (``part``).

    This is the second pass of a prefix sum. The window and the broadcast handle only one row per partition.
    """
    totals = materialized_df.groupBy("part").agg(F.sum(value).alias("total"))
    return materialized_df.join(
        F.broadcast(
            totals.select(
                "part", exclusive_running_sum("total", "part").alias("part_start")
            )
        ),
        "part",
    )


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``rank``: each row's zero-based position in the global sort order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of this id are the row number within the partition.
    local_rank = F.monotonically_increasing_id() % 2**33
    materialized_df = materialize(
        sorted_df.withColumns({"part": F.spark_partition_id(), "rank": local_rank})
    )
    return with_partition_offsets(materialized_df, F.lit(1)).select(
        *df.columns, F.expr("part_start + rank as rank")
    )


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``node`` reachable from each node via the ``(node, neighbour)`` edges."""
    labels = materialize(connected_components(edges))
    components = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("members")
    )
    component_ids = join_groups(labels, components, "component", "node").select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node")
    )
