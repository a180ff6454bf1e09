"""Near-duplicate embedding detection using an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most ``sqrt(2 - 2t)``, the grid's epsilon.
Vectors are sorted by grid cell on the leading principal axes, and the sorted sequence is recursively self-joined:
a pair of intervals is pruned if their bounding boxes on those axes are more than epsilon apart, and is split
otherwise. Spark handles the upper levels with joins on a bounding box tree and assigns each remaining interval
pair to a task, which recurses down to small matrix products. Projection never increases a distance, so there are
no false negatives. Pruning depends on the data: if vectors are spread evenly over many dimensions, few pairs can
be ruled out and the cost is quadratic in the number of vectors.

Identical vectors are deduplicated before the join, and tasks return counts and a spanning forest instead of all pairs.
An interval is shuffled once per candidate pair, so intervals are large and vectors keep their input precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tieout.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from tieout.llm.batches import Batches, map_batches, with_arrow_columns
from tieout.llm.copies import collapse_duplicates, is_representative
from tieout.llm.groups import join_groups, with_connected_components, with_global_rank
from tieout.operators.components import union_roots
from tieout.storage.scratch import materialize

_FAN_OUT = 16
_LEAF_ROWS = 256

# Added to the squared epsilon so that rounding errors cannot prune a pair exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def _pack_vectors(precision: np.dtype, vectors: pa.Array) -> dict[str, pa.Array]:
    """Serialize each vector to bytes, returning null for null, empty, zero or non-finite vectors."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = (
        vectors.flatten()
        .cast(pa.from_numpy_dtype(precision))
        .to_numpy(zero_copy_only=False)
    )
    row_indices = np.repeat(np.arange(len(vectors)), sizes)
    finite_counts, nonzero_counts = (
        np.bincount(row_indices, mask, len(vectors))
        for mask in (np.isfinite(values), values != 0)
    )
    packed = to_binary_array(values, sizes_to_offsets(sizes) * precision.itemsize).cast(
        pa.binary()
    )
    return {
        "packed": pc.if_else(
            (finite_counts == sizes) & (nonzero_counts > 0), packed, None
        )
    }


@dataclass(frozen=True)
class _VectorLayout:
    """The dtype and maximum dimension of the packed vectors."""

    precision: np.dtype
    width: int

    def units(self, packed: pa.Array) -> np.ndarray:
        """Unpack vectors into a float64 matrix of L2-normalized rows, zero-padding shorter vectors."""
        (data, offsets), matrix = flatten_bytes(packed), np.zeros(
            (len(packed), self.width)
        )
        matrix[
            np.arange(self.width) < np.diff(offsets)[:, None] // self.precision.itemsize
        ] = data.view(self.precision)
        # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
        matrix /= np.maximum(matrix.max(axis=1), -matrix.min(axis=1))[:, None]
        matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
        return matrix


def _sum_moments(space: _VectorLayout, batches: Batches) -> Batches:
    moments = np.zeros((space.width + 1, space.width + 1))
    for batch in batches:
        augmented = np.column_stack([space.units(batch["packed"]), np.ones(len(batch))])
        moments += augmented.T @ augmented
    flat_indices = np.flatnonzero(np.tril(moments))
    yield pa.record_batch(
        {"place": flat_indices, "moment": moments.ravel()[flat_indices]}
    )


def _compute_principal_axes(
    distinct_df: DataFrame, space: _VectorLayout, count: int
) -> np.ndarray:
    """Return the top ``count`` principal axes as matrix columns. Only covariance statistics are collected to the driver."""
    partial_sums_df = map_batches(
        distinct_df.select("packed"),
        partial(_sum_moments, space),
        "place bigint, moment double",
    )
    sums = (
        partial_sums_df.groupBy("place").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((space.width + 1, space.width + 1))
    moments.flat[sums["place"].to_numpy()] = sums["moment"].to_numpy()
    totals = moments[-1, :-1]
    num_rows = max(moments[-1, -1], 1)
    return np.linalg.eigh(
        moments[:-1, :-1] - np.outer(totals, totals) / num_rows, "L"
    ).eigenvectors[:, ::-1][:, :count]


def _with_grid_order(
    distinct_df: DataFrame,
    space: _VectorLayout,
    axes: np.ndarray,
    epsilon: float,
    interval_rows: int,
) -> DataFrame:
    """Add each vector's projected ``point``, its ``rank`` in grid cell order, and its ``interval``."""

    def project(packed: pa.Array) -> dict[str, pa.Array]:
        points = (space.units(packed) @ axes).ravel()
        return {
            "point": pa.FixedSizeListArray.from_arrays(points, axes.shape[1]).cast(
                pa.list_(pa.float64())
            )
        }

    projected_df = with_arrow_columns(
        distinct_df.select("node", "members", "packed"),
        ["packed"],
        project,
        "point array<double>",
    )
    cell = F.array(
        *[F.floor(F.col("point")[axis] / epsilon) for axis in range(axes.shape[1])]
    )
    ranked_df = with_global_rank(projected_df, cell, "node")
    return ranked_df.withColumn(
        "interval", F.call_function("div", F.col("rank"), F.lit(interval_rows))
    )


def _close_intervals(
    sequence: DataFrame, intervals: int, axes: int, epsilon: float
) -> DataFrame:
    """Return candidate interval pairs with ``first <= second``, pruning top-down by bounding box distance."""

    def compute_bounding_boxes(
        df: DataFrame, low_column: str, high_column: str, intervals_per_box: int
    ) -> DataFrame:
        return df.groupBy(
            F.expr(f"`interval` div {intervals_per_box} as `interval`")
        ).agg(
            F.array(*[F.min(F.col(low_column)[axis]) for axis in range(axes)]).alias(
                "low"
            ),
            F.array(*[F.max(F.col(high_column)[axis]) for axis in range(axes)]).alias(
                "high"
            ),
        )

    gaps = (
        f"greatest(first_low[{a}] - second_high[{a}], second_low[{a}] - first_high[{a}], 0)"
        for a in range(axes)
    )
    squared_distance = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
    leaf_boxes_df = materialize(compute_bounding_boxes(sequence, "point", "point", 1))
    num_levels = 1
    while _FAN_OUT**num_levels < intervals:
        num_levels += 1
    pairs_df = sequence.sparkSession.range(1, numPartitions=1).selectExpr(
        "id as first", "id as second"
    )
    for level in reversed(range(num_levels)):
        boxes_df = (
            compute_bounding_boxes(leaf_boxes_df, "low", "high", _FAN_OUT**level)
            if level
            else leaf_boxes_df
        )
        for side in ("first", "second"):
            children = F.sequence(
                F.col(side) * _FAN_OUT, F.col(side) * _FAN_OUT + _FAN_OUT - 1
            )
            pairs_df = pairs_df.withColumn(side, F.explode(children))
            pairs_df = pairs_df.join(
                boxes_df.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs_df = (
            pairs_df.where("first <= second")
            .where(squared_distance <= epsilon**2)
            .select("first", "second")
        )
    return pairs_df


@dataclass(frozen=True, eq=False)
class _Interval:
    """A contiguous range of a task's rows in grid order."""

    points: np.ndarray
    rows: slice

    def __len__(self) -> int:
        return self.rows.stop - self.rows.start

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self.points[self.rows].min(axis=0), self.points[self.rows].max(axis=0)

    @cached_property
    def halves(self) -> list[_Interval]:
        if len(self) <= _LEAF_ROWS:
            return [self]
        start = self.rows.start
        middle = self.rows.start + len(self) // 2
        stop = self.rows.stop
        return [
            _Interval(self.points, slice(start, middle)),
            _Interval(self.points, slice(middle, stop)),
        ]


def _find_candidate_leaf_pairs(
    first: _Interval, second: _Interval, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    gaps = np.maximum(first.box[0] - second.box[1], second.box[0] - first.box[1]).clip(
        min=0
    )
    if first.rows.start > second.rows.start or gaps @ gaps > epsilon**2:
        return
    if max(len(first), len(second)) <= _LEAF_ROWS:
        yield first.rows, second.rows
        return
    for first_child in first.halves:
        for second_child in second.halves:
            yield from _find_candidate_leaf_pairs(first_child, second_child, epsilon)


def _find_similar_pairs(
    units: np.ndarray, leaf_pairs: Iterator[tuple[slice, slice]], threshold: float
) -> Iterator[np.ndarray]:
    """Yield row index pairs that meet the threshold, as ``(2, n)`` edge arrays of roughly ``len(units)`` pairs each.

    A float32 prefilter is twice as fast. It only discards rows that miss the threshold by more than its rounding error.
    """
    units_f32 = units.astype(np.float32)
    margin = (units.shape[1] + 4) * float(np.finfo(np.float32).eps)
    pending, count = [], 0
    for left, right in leaf_pairs:
        similarities = units_f32[left] @ units_f32[right].T
        if similarities.max() < threshold - margin:
            continue
        candidates = left.start + np.flatnonzero(
            similarities.max(axis=1) >= threshold - margin
        )
        row, column = np.nonzero(units[candidates] @ units[right].T >= threshold)
        pending.append(np.stack([candidates[row], right.start + column]))
        if (count := count + len(row)) >= len(units):
            yield np.hstack(pending)
            pending, count = [], 0
    if pending:
        yield np.hstack(pending)


def _join_intervals(
    space: _VectorLayout,
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
    table: pa.Table,
) -> pa.Table:
    """Join two intervals, or self-join one, returning each matched vector's local ``links`` count and root ``neighbour``."""
    table = table.sort_by("rank")
    nodes, member_counts, interval_ids = (
        table[name].to_numpy() for name in ("node", "members", "interval")
    )
    packed = table["packed"].combine_chunks()
    units = space.units(packed)
    sizes = pc.binary_length(packed).to_numpy()
    points = units @ axes
    second_start = int(np.searchsorted(interval_ids, interval_ids[-1]))
    second = _Interval(points, slice(second_start, len(table)))
    first = _Interval(points, slice(0, second_start)) if second_start else second

    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for edges in _find_similar_pairs(
        units, _find_candidate_leaf_pairs(first, second, epsilon), threshold
    ):
        edges = edges.compress(
            (edges[0] < edges[1]) & (sizes[edges[0]] == sizes[edges[1]]), axis=1
        )
        np.add.at(link_counts, edges.ravel(), member_counts[edges[::-1].ravel()])
        roots = union_roots(roots, edges)
    return pa.table(
        {"node": nodes, "neighbour": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    grid_axes: int = 8,
    interval_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` counts a
    row's direct links, ``component_id`` is the minimum id in its connected component, and the row with that id is kept.
    The grid has ``grid_axes`` axes and a task holds two intervals of up to ``interval_bytes``; neither affects the result.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links, and vectors of
    different dimensions are never linked. Duplicate rows are linked to each other and get the same result. Rows with
    a null id can also be linked; a component with only null ids gets a surrogate id near the maximum bigint.
    Input columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1.")
    epsilon = math.sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)
    precision = np.dtype(
        np.float32
        if vectors.schema["embedding"].dataType.elementType == FloatType()
        else np.float64
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    df = with_arrow_columns(
        df, ["embedding"], partial(_pack_vectors, precision), "packed binary"
    )
    df = materialize(
        df.select("vec_id", "packed", F.unhex(F.sha2("packed", 256)).alias("digest"))
    )
    valid_df = df.where("digest is not null")
    distinct_df = materialize(
        collapse_duplicates(valid_df, "digest", "vec_id", "packed")
    )
    count, max_vector_bytes = distinct_df.agg(
        F.count("*"), F.max(F.octet_length("packed"))
    ).first()
    max_vector_bytes = max_vector_bytes or precision.itemsize
    space = _VectorLayout(precision, max_vector_bytes // precision.itemsize)

    axes = _compute_principal_axes(distinct_df, space, grid_axes)
    # Use enough intervals to produce roughly one interval pair per core.
    min_intervals = math.isqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism)
    interval_rows = max(
        min(interval_bytes // max_vector_bytes, -(-count // min_intervals)), 1
    )
    grid_ordered_df = _with_grid_order(distinct_df, space, axes, epsilon, interval_rows)
    pairs_df = _close_intervals(
        grid_ordered_df, -(-count // interval_rows), axes.shape[1], epsilon
    )
    pair_intervals_df = materialize(
        pairs_df.withColumn(
            "interval", F.explode(F.array_distinct(F.array("first", "second")))
        )
    )
    matches_df = materialize(
        grid_ordered_df.drop("point")
        .join(pair_intervals_df, "interval")
        .groupBy("first", "second")
        .applyInArrow(
            lambda table: _join_intervals(space, axes, threshold, epsilon, table),
            "node bigint, neighbour bigint, links bigint",
        )
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = with_connected_components(
        distinct_df.drop("packed").join(link_counts_df, "node", "left"),
        matches_df.where("node != neighbour"),
    )
    components_df = materialize(
        components_df.withColumn("n_links", F.expr("members - 1 + coalesce(links, 0)"))
    )
    clustered_df = join_groups(
        valid_df.drop("packed"), components_df, "digest", "vec_id"
    ).select(
        "vec_id", "n_links", "component_id", is_representative("vec_id").alias("kept")
    )
    return clustered_df.union(
        df.where("digest is null").selectExpr("vec_id", "0", "vec_id", "true")
    )
