"""Tests for source mixing, checked against a water-filling reference that uses exact rational arithmetic."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import SMALL_BATCH_CONF, create_documents_df, create_edge_case_df
from tests.support import get_physical_plan, collect_sorted_rows, spark_settings
from tieout.llm.mixing import MixConfig, assign_cyclic_weights, mix_documents, plan_mix

RULES = MixConfig(share=1.5, max_epochs=2)
DOCUMENTS_PER_SOURCE = {
    "B": 3,
    "a": 400,
    "src10": 60,
    "src2": 20,
    "～": 90,
    "\U0001f600": 30,
    None: 10,
}


def make_rows_with_sources():
    rng = random.Random(4)
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    return [
        (doc_id, "word s\x0b" * rng.randrange(40), None, source)
        for doc_id, source in enumerate(sources)
    ]


def reference_water_fill(sizes, weights, share, max_epochs):
    targets, budget = {}, Fraction(share) * sum(sizes.values())
    while remaining_sources := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in remaining_sources
            if level * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped_targets or {
            source: level * weights[source] for source in remaining_sources
        }
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 1.95, 3])
def test_targets_match_water_filling_and_are_met_within_half_a_document(spark, share):
    rows = make_rows_with_sources()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.encode().split())
    targets = reference_water_fill(
        sizes, dict(zip(DOCUMENTS_PER_SOURCE, [5, 2, 1] * 3)), share, 2
    )

    docs = create_documents_df(spark, rows)
    plan_rows = plan_mix(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), MixConfig(share, max_epochs=2)
    ).collect()

    assert sorted(row.doc_id for row in plan_rows) == list(range(len(rows)))
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert {row.repeats for row in source_rows} <= {
            target // sizes[source],
            -(-target // sizes[source]),
        }


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix_plan(num_partitions, config):
        docs = create_documents_df(spark, make_rows_with_sources(), num_partitions)
        return collect_sorted_rows(
            plan_mix(docs, assign_cyclic_weights(docs, [5, 2, 1]), config)
        )

    with spark_settings(spark, SMALL_BATCH_CONF | {"spark.sql.shuffle.partitions": 19}):
        multi_partition_plan = collect_mix_plan(11, RULES)
    assert (
        collect_mix_plan(1, RULES)
        == multi_partition_plan
        != collect_mix_plan(1, MixConfig(1.5, 2, seed=1))
    )


def test_excludes_sources_with_no_weight_or_no_words(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a b", None, "web"),
            (2, "c d", None, "unlisted"),
            (3, None, None, "blank"),
        ],
    )
    weights_df = spark.sql(
        "values ('web', 1d), ('web', 3d), ('blank', 1d), ('absent', 9d) as listed(source, weight)"
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights_df), "doc_id", "target", "repeats"
    ) == [(1, 4, 2), (2, 0, 0), (3, 0, 0)]


def test_edge_case_rows_are_resampled_as_planned_without_python_udfs(spark):
    docs = create_edge_case_df(spark)
    weights_df = assign_cyclic_weights(docs, [5, 2, 1])
    plan_df = plan_mix(docs, weights_df, RULES)
    mixed_df = mix_documents(docs, weights_df, RULES)
    assert plan_df.count() == docs.count() and mixed_df.columns == docs.columns
    assert collect_sorted_rows(
        mixed_df.groupBy("doc_id").count()
    ) == collect_sorted_rows(plan_df.groupBy("doc_id").sum("repeats"))
    assert [
        size
        for _, size in collect_sorted_rows(
            plan_df.where("doc_id < 7"), "doc_id", "size"
        )
    ] == [0, 0, 0, 0, 2, 1, 4]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(plan_df))


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
