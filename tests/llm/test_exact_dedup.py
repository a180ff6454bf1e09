"""Tests for exact deduplication, checked against a dictionary-based reference implementation."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_df,
    generate_text,
)
from tests.support import collect_sorted_rows, spark_settings
from tieout.llm import exact_dedup
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.survivors import filter_kept_documents
from tieout.storage.scratch import materialize


def make_texts_with_duplicates():
    rng = random.Random(3)
    header = "The same long header stands before each of these. "
    choices = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "àb çd",
        "ÀB ÇD",
        *[header + generate_text(rng, 3) for _ in range(30)],
        *["hot"] * 25,
    ]
    return dict(enumerate(rng.choices(choices, k=400), start=-5))


def reference_exact_dedup(texts, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            select_keep_id(ids),
            len(ids),
            doc_id == select_keep_id(ids),
            sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_partitions(spark, keep, best):
    texts = make_texts_with_duplicates()
    with spark_settings(spark, SMALL_BATCH_CONF):
        assert collect_sorted_rows(
            find_exact_duplicates(create_documents_df(spark, texts), keep).drop(
                "text_key"
            )
        ) == reference_exact_dedup(texts, best)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    texts = make_texts_with_duplicates()
    monkeypatch.setattr(
        F, "xxhash64", lambda column: (F.length(column) % 2).cast("bigint")
    )
    with spark_settings(spark, SMALL_BATCH_CONF):
        assert collect_sorted_rows(
            find_exact_duplicates(create_documents_df(spark, texts)).drop("text_key")
        ) == reference_exact_dedup(texts, min)


def test_hot_key_is_sorted_across_multiple_partitions(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with spark_settings(spark, SMALL_BATCH_CONF):
        result_df = find_exact_duplicates(
            create_documents_df(spark, dict.fromkeys(range(800), "same"))
        )
        assert collect_sorted_rows(
            result_df.select("keep_id", "group_size").distinct()
        ) == [(0, 800)]
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                materialized_dfs[0].groupBy("part").count()
            )
        )
        < 200
    )


def test_handles_edge_cases(spark):
    docs = create_edge_case_df(spark)
    result_df = find_exact_duplicates(docs, "largest")
    duplicates = collect_sorted_rows(
        result_df.where("group_size > 1"), "doc_id", "keep_id", "kept"
    )
    assert duplicates == [
        (0, 1, False),
        (1, 1, True),
        (100, 100, False),
        (100, 100, True),
    ]
    deduplicated_df = filter_kept_documents(docs, result_df)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        *range(1, 10),
        99,
        100,
        101,
        101,
        None,
        None,
    ]


def test_prefers_non_null_id(spark):
    result_df = find_exact_duplicates(
        create_documents_df(spark, [(None, "a"), (7, "A")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id", "kept") == [
        (7, 7, True),
        (None, 7, False),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
