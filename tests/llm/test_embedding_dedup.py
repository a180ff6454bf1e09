"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, spark_settings
from tieout.llm import embedding_dedup
from tieout.llm.embedding_dedup import find_similar_vectors


def create_embeddings_df(spark, rows, element_type="float64"):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.type_for_alias(element_type))}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_clustered_vectors(count, dimensions, noise):
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(count // 6, dimensions))
    vectors = centroids[rng.zipf(1.3, count) % len(centroids)] + rng.normal(
        0, noise, (count, dimensions)
    )
    return rng.permutation(np.vstack([vectors, vectors[:40], 2 * vectors[:5]]))


def brute_force_dedup(vectors, threshold):
    normalized = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = normalized @ normalized.T >= threshold
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum() - 1, components[node], components[node] == node)
        for node in range(len(normalized))
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "interval_rows"),
    [(64, 0.9, 10_000), (64, 0.9, 300), (3, 0.999, 700), (3, 0.99, 4)],
)
def test_edge_counts_and_components_match_brute_force(
    spark, dimensions, threshold, interval_rows
):
    vectors = make_clustered_vectors(1200, dimensions, noise=0.35)
    with spark_settings(spark, SMALL_BATCH_CONF):
        embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
        actual = collect_sorted_rows(
            find_similar_vectors(
                embeddings_df, threshold, interval_bytes=interval_rows * dimensions * 8
            )
        )
    assert actual == brute_force_dedup(vectors, threshold)


def test_float32_vectors_at_threshold_are_compared_in_float64(spark):
    rng = np.random.default_rng(11)
    bases = np.linalg.qr(rng.normal(size=(300, 64, 2))).Q
    vectors = (
        np.vstack([bases[..., 0], bases @ [0.9, np.sqrt(1 - 0.9**2)]])
        .astype(np.float32)
        .astype(np.float64)
    )
    invalid_rows = [(600, [1.0, None]), (601, [0.0] * 64), (602, None)]
    actual = collect_sorted_rows(
        find_similar_vectors(
            create_embeddings_df(
                spark, [*enumerate(vectors.tolist()), *invalid_rows], "float32"
            )
        )
    )
    assert actual == brute_force_dedup(vectors, 0.9) + [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows
    ]
    assert 200 < sum(degree for _, degree, *_ in actual) < 400


def test_prunes_distant_interval_pairs(spark, monkeypatch):
    original_close_intervals = embedding_dedup._close_intervals
    pair_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "_close_intervals",
        lambda *args: pair_dfs.append(original_close_intervals(*args)) or pair_dfs[0],
    )
    vectors = np.random.default_rng(10).normal(size=(1000, 3))
    find_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        0.999,
        interval_bytes=20 * 3 * 8,
    )
    assert 50 <= pair_dfs[0].count() < 50 * 51 / 2 / 4


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 1e-302]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(30, [0.0, 1.0]), (30, [0.0, 1.0]), (None, [0.01, 1.0])]
    actual = collect_sorted_rows(
        find_similar_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        )
    )
    assert actual[:12] == [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert actual[12:15] == [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    assert actual[15:] == [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]


def test_handles_empty_input_and_no_valid_vectors(spark):
    assert find_similar_vectors(create_embeddings_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        find_similar_vectors(create_embeddings_df(spark, [(1, None)]))
    ) == [(1, 0, 1, True)]
