"""Tests for the toxicity models. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    create_labels_df,
    create_edge_case_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tieout.llm.toxicity import fit_toxicity, score_toxicity, hash_words
from tieout.llm.training import join_labels

INSULTS = ["nitwit", "Dolt,", "OAF!", "get lost"]


def make_example_text(rng, is_toxic):
    """Generate a toxic or non-toxic text.

    Both classes use "get" and "lost" equally often, but only toxic texts insert them as a bigram.
    """
    words = generate_text(rng, 60).split()
    for term in (
        [*rng.choices(INSULTS[:3], k=2), INSULTS[3]] if is_toxic else INSULTS[3].split()
    ):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def make_examples(seed, count):
    rng = random.Random(seed)
    return [
        (doc_id, make_example_text(rng, doc_id % 5 == 0), int(doc_id % 5 == 0))
        for doc_id in range(count)
    ]


def fit(spark, rows, **kwargs):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    return fit_toxicity(
        docs_df,
        create_labels_df(spark, [(doc_id, label) for doc_id, _, label in rows]),
        **kwargs,
    )


def scores(spark, model, texts):
    scored_df = score_toxicity(
        create_documents_df(spark, dict(enumerate(texts))), model
    )
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, 0),
        (901, "", 1),
        (902, "unlabelled", None),
        (None, "no id", 1),
        *[(903, "twice", 0)] * 2,
    ]
    return fit(spark, make_examples(17, 600) + edge_case_rows)


def test_classifies_held_out_texts(spark, model):
    held_out = make_examples(18, 300)
    actual_scores = scores(spark, model, [text for _, text, _ in held_out])
    assert [int(score >= 0.3) for score in actual_scores] == [
        label for *_, label in held_out
    ]


def test_detects_toxic_bigram_of_non_toxic_words(spark, model):
    bigram_score, reversed_score = scores(
        spark, model, ["on th get lost an er", "on th lost get an er"]
    )
    assert bigram_score > 0.9 and reversed_score < 0.1


def test_score_detects_trailing_insults_and_is_length_invariant(spark, model):
    clean_text = generate_text(random.Random(19), 5000)
    toxic_text = make_example_text(random.Random(19), True)
    clean_score, trailing_score, single_score, repeated_score = scores(
        spark,
        model,
        [clean_text, clean_text + " oaf" * 300, toxic_text, f"{toxic_text} " * 50],
    )
    assert clean_score < 0.1 < 0.9 < trailing_score and repeated_score == pytest.approx(
        single_score, abs=0.02
    )


@pytest.mark.parametrize("before", [b"get", b"nitwit", b"", b"unheard"])
def test_next_word_probabilities_sum_to_one_per_class(model, before):
    word_hashes = np.concatenate([model.words, hash_words([b"unknown", before])])
    word_indices = np.arange(len(word_hashes) - 1)
    assert model.probabilities(
        word_hashes, np.full(len(word_indices), len(word_indices)), word_indices
    ).sum(axis=0) == pytest.approx([1, 1])


def test_duplicate_toxic_texts_do_not_bias_non_toxic_words(spark):
    clean_text = "gardens need water in summer"
    duplicate_rows = [(1000 + i, f"{clean_text} oaf", 1) for i in range(200)]
    assert (
        scores(
            spark, fit(spark, make_examples(20, 600) + duplicate_rows), [clean_text]
        )[0]
        < 0.3
    )


def test_words_exclusive_to_non_toxic_class_do_not_mask_insults(spark):
    rng = random.Random(23)
    non_toxic_rows = [
        (1000 + i, generate_text(rng, 60, "south"), 0) for i in range(300)
    ]
    clean_text = generate_text(rng, 60, "south")
    actual_scores = scores(
        spark,
        fit(spark, make_examples(23, 600) + non_toxic_rows),
        [clean_text, f"{clean_text} nitwit oaf get lost"],
    )
    assert actual_scores[0] < 0.3 < actual_scores[1]


def test_detects_insults_with_capped_sample_and_vocabulary(spark):
    capped_model = fit(
        spark, make_examples(21, 600), max_documents_per_class=60, max_words=50
    )
    clean_score, toxic_score = scores(
        spark,
        capped_model,
        [make_example_text(random.Random(22), is_toxic) for is_toxic in (False, True)],
    )
    assert len(capped_model.words) == 50 and clean_score < 0.3 < toxic_score


def digits_to_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_uses_all_labelled_documents_for_counts_and_calibration(spark):
    full_model = fit(
        spark, [(doc_id, digits_to_letters(doc_id), 0) for doc_id in range(6000)]
    )
    assert np.isin(
        hash_words([digits_to_letters(doc_id).encode() for doc_id in range(6000)]),
        full_model.words,
    ).all()
    assert scores(spark, full_model, ["b"]) == pytest.approx([1 / 6002], 1e-4)


@pytest.fixture(scope="module")
def broadcast_whole(spark):
    return fit(spark, make_examples(24, 600))


@pytest.mark.parametrize(
    "bounds", [{"max_words": 2}, {"max_words": 50}, {"max_pairs": 0}]
)
def test_results_are_independent_of_broadcast_size(spark, broadcast_whole, bounds):
    texts = [
        *(text for _, text, _ in make_examples(25, 40)),
        None,
        "",
        "get lost",
        "unheard oaf oaf unheard",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, "dolt")])
    )
    capped_model = fit(spark, make_examples(24, 600), **bounds)
    baseline_df = score_toxicity(docs_df, broadcast_whole)
    all_likelihood_columns = ["toxic_log_likelihood", "ordinary_log_likelihood"]
    for likelihood_columns, expected_df in [
        (all_likelihood_columns, baseline_df),
        ([], baseline_df.drop(*all_likelihood_columns)),
    ]:
        actual_df, columns = score_toxicity(
            docs_df, capped_model, likelihoods=bool(likelihood_columns)
        ), ["doc_id", "score", *likelihood_columns]
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_sorted_rows(actual_df, *columns) == [
            pytest.approx(row, abs=1e-9)
            for row in collect_sorted_rows(expected_df, *columns)
        ]


def test_bigram_with_many_contexts_in_both_classes_is_not_flagged(spark):
    texts = [
        " ".join(
            f"{digits_to_letters(1000 * doc_id + position)} so zz"
            for position in range(1000)
        )
        for doc_id in range(400)
    ]
    assert (
        len(
            fit(
                spark,
                [
                    (doc_id, text, int(doc_id % 10 == 0))
                    for doc_id, text in enumerate(texts)
                ],
            ).pairs
        )
        == 0
    )


def test_join_labels_returns_same_rows_with_and_without_broadcast(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 1), (None, 1)]
    )
    for broadcast_limit in (0, 10):
        joined_df = join_labels(docs_df, labels_df, max_broadcast=broadcast_limit)
        assert collect_sorted_rows(joined_df) == [
            (1, "a", 1, 1.0),
            (1, "b", 1, 1.0),
            (2, None, 0, 1.0),
        ]


def test_scores_edge_case_rows(spark, model):
    rows = collect_sorted_rows(
        score_toxicity(create_edge_case_df(spark), model), "doc_id", "score"
    )
    assert len(rows) == 17 and all(0 <= score < 0.3 for _, score in rows)
    assert len({score for _, score in rows[:5]}) == 1


def test_handles_no_labels_single_class_and_empty_input(spark, model):
    assert scores(spark, fit(spark, []), ["oaf", None]) == [0.5, 0.5]
    assert scores(
        spark, fit(spark, [(1, "a b", 0), (2, "c", 0)]), ["a b", "oaf"]
    ) == pytest.approx([0.25, 0.25], 1e-4)
    assert scores(spark, model, []) == []
