"""Tests for the quality classifier. The low-quality texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    create_edge_case_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tieout.llm.boosting import BoostingParams, fit_forest
from tieout.llm.quality import compute_document_statistics, fit_quality, score_quality
from tieout.llm.training import sample_labelled_documents

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 60,
    lambda text: f"{text[:40]}.\n" * 12,
]


def make_examples(seed, count):
    rng = random.Random(seed)
    texts = [
        ".\n".join(
            generate_text(rng, 12).capitalize() for _ in range(rng.randint(2, 9))
        )
        for _ in range(count)
    ]
    return [
        (n, text, 1) if n % 3 else (n, rng.choice(TEXT_CORRUPTIONS)(text), 0)
        for n, text in enumerate(texts)
    ]


def tables(spark, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    return docs, create_labels_df(spark, [(doc_id, label) for doc_id, _, label in rows])


@pytest.fixture(scope="module")
def forest(spark):
    edge_case_rows = [
        (900, None, 0),
        (901, "unlabelled", None),
        (None, "no id", 1),
        (902, "Twice.", 1),
        (902, "Twice.", 1),
    ]
    return fit_quality(*tables(spark, make_examples(23, 400) + edge_case_rows))


def test_statistics_match_hand_computed_values():
    actual = compute_document_statistics(pa.array(["go on", "GO on 42 #\nGO on.\n"]))
    expected = {
        "bytes": 18,
        "words": 6,
        "lines": 2,
        "digit_share": 2 / 18,
        "symbol_share": 1 / 18,
        "mean_word_length": 2,
        "shouted_word_share": 2 / 6,
        "alphabetic_word_share": 4 / 6,
        "distinct_word_share": 5 / 6,
        "top_word_share": 2 / 6,
        "repeated_word_pair_share": 0,
        "finished_line_share": 1 / 2,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b a b",
        "a b",
        *(text for _, text, _ in make_examples(24, 9)),
    ]
    unbatched_stats = [
        [values[0] for values in compute_document_statistics(pa.array([text])).values()]
        for text in texts
    ]
    assert (
        np.column_stack(
            list(compute_document_statistics(pa.array(texts)).values())
        ).tolist()
        == unbatched_stats
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(25).uniform(-1, 1, (3000, 3))
    labels = ((features[:, 0] > 0.2) != (features[:, 1] > -0.1)).astype(int)
    model = fit_forest(
        features[:2000], labels[:2000], np.ones(2000), BoostingParams(trees=40)
    )
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, tree, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + (2 if goes_right else 1))

    expected = [
        1
        / (
            1
            + math.exp(
                -model.base - sum(traverse_tree(row, tree) for tree in range(40))
            )
        )
        for row in features[:50]
    ]
    assert model.probabilities(features[:50]) == pytest.approx(expected)


def test_classifies_held_out_texts(spark, forest):
    held_out = make_examples(26, 300)
    scored_rows = collect_sorted_rows(
        score_quality(tables(spark, held_out)[0], forest), "doc_id", "score"
    )
    assert [int(score >= 0.3) for _, score in scored_rows] == [
        label for *_, label in held_out
    ]


def test_sample_is_capped_per_class_and_reweighted_to_class_proportions(spark):
    sample_df = sample_labelled_documents(
        *tables(spark, make_examples(27, 300)), per_class=30, seed=0
    )
    assert collect_sorted_rows(sample_df.groupBy("label", "weight").count()) == [
        (0, 2 / 3, 30),
        (1, 4 / 3, 30),
    ]


def test_handles_edge_cases(spark, forest):
    scored_rows = collect_sorted_rows(
        score_quality(create_edge_case_df(spark), forest), "doc_id", "score"
    )
    assert (
        len(scored_rows) == 17
        and all(0 <= score <= 1 for _, score in scored_rows)
        and scored_rows[0][1] == scored_rows[1][1]
    )


def test_handles_no_labels_single_class_and_empty_input(spark, forest):
    docs = create_documents_df(spark, {1: "Good text.", 2: None})
    assert collect_sorted_rows(
        score_quality(docs, fit_quality(*tables(spark, []))), "score"
    ) == [(0.5,), (0.5,)]
    first, second = collect_sorted_rows(
        score_quality(
            docs, fit_quality(docs, create_labels_df(spark, [(1, 1), (2, 1)]))
        ),
        "score",
    )
    assert first == second > (0.5,)
    assert score_quality(create_documents_df(spark, []), forest).collect() == []
