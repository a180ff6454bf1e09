"""Tests for language identification, checked against a byte-by-byte PPM reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    create_edge_case_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tieout.llm import language_id
from tieout.llm.language_id import fit_languages, identify_languages, is_recognised


def make_labelled_rows(seed, docs_per_language, num_words):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, num_words, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * docs_per_language)
    ]


def reference_code_length(train_texts, text, order):
    context_counts = defaultdict(Counter)
    for train_bytes in map(str.encode, train_texts):
        for pos, byte in enumerate(train_bytes):
            for length in range(min(pos, order) + 1):
                context_counts[train_bytes[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for byte_counts in filter(
            None,
            [
                context_counts[data[pos - length : pos]]
                for length in range(min(pos, order), -1, -1)
            ],
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(11, 20, 50),
        (900, None, "north"),
        (901, "", "void"),
        (None, "unlabelled", None),
    ]
    return fit_languages(with_conflicting_columns(create_documents_df(spark, rows)))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(
    spark, monkeypatch, order
):
    rows = make_labelled_rows(12, 4, 20)
    fitted_model = fit_languages(create_documents_df(spark, rows), order)
    texts = [
        *(text for _, text, _ in make_labelled_rows(13, 2, 9)),
        "",
        "t",
        "zq 確認 thz",
    ]
    monkeypatch.setattr(language_id, "BATCH_BYTES", 11)
    expected = [
        [
            reference_code_length(
                [train_text for _, train_text, label in rows if label == lang],
                text,
                order,
            )
            for lang in sorted(SYLLABLES)
        ]
        for text in texts
    ]
    assert fitted_model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize(("order", "max_grams"), [(0, 0), (4, 300), (6, 40)])
def test_scoring_includes_ngrams_beyond_broadcast_limit(
    spark, monkeypatch, order, max_grams
):
    rows = make_labelled_rows(12, 4, 20)
    fitted_model = fit_languages(create_documents_df(spark, rows), order, max_grams)
    texts = [
        *(text for _, text, _ in make_labelled_rows(13, 2, 9)),
        rows[0][1],
        "t",
        "en",
        "zq 確認 thz",
    ]
    languages = sorted(SYLLABLES)
    train_corpora = [
        [train_text for _, train_text, label in rows if label == lang]
        for lang in languages
    ]
    expected = np.array(
        [
            [
                reference_code_length(train_texts, text, order)
                for train_texts in train_corpora
            ]
            for text in texts
        ]
    )
    actual = identify_languages(
        create_documents_df(spark, dict(enumerate(texts))), fitted_model
    )
    actual = sorted(
        actual.select("doc_id", "lang_pred", "score", "code_bits").collect()
    )
    _, predicted_languages, scores, bits = map(list, zip(*actual))
    assert bits == pytest.approx(expected.min(axis=1))
    assert predicted_languages == [
        languages[best_index] for best_index in expected.argmin(axis=1)
    ]
    assert scores == pytest.approx(
        1 / np.exp2(expected.min(axis=1)[:, None] - expected).sum(axis=1)
    )
    monkeypatch.setattr(language_id, "BATCH_BYTES", 11)
    assert fitted_model.code_lengths(pa.array(texts)) == pytest.approx(expected)


@pytest.fixture(scope="module")
def split_model(spark):
    return fit_languages(
        create_documents_df(spark, make_labelled_rows(14, 5, 50)), max_grams=300
    )


def test_split_model_retains_all_ngrams_and_probabilities_sum_to_one(
    split_model, monkeypatch
):
    broadcast_count = sum(
        len(tree.grams) for tree in split_model.frequent.trees.values()
    )
    train_samples = [
        (text.encode(), lang) for _, text, lang in make_labelled_rows(14, 5, 50)
    ]
    ngrams = {
        (lang, text[pos : pos + size])
        for text, lang in train_samples
        for pos in range(len(text))
        for size in range(1, 6)
    }
    assert 0 < broadcast_count <= 300 and broadcast_count + split_model.rare.where(
        "key > 0"
    ).count() == len(ngrams)
    monkeypatch.setattr(language_id, "letters_only", lambda texts: texts)
    for context in (b"", b"th", b"sch ", b"zzzz"):
        bits = split_model.code_lengths(
            pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        )
        assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1] * 3)


def test_edge_case_and_empty_input_results_are_independent_of_broadcast_limit(
    spark, split_model
):
    docs = create_edge_case_df(spark)
    broadcast_model = fit_languages(
        create_documents_df(spark, make_labelled_rows(14, 5, 50))
    )
    split_df, broadcast_df = (
        identify_languages(docs, fitted_model)
        for fitted_model in (split_model, broadcast_model)
    )
    assert split_df.dtypes == broadcast_df.dtypes and split_df.columns == [
        *docs.columns,
        "code_bits",
    ]
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    actual, expected = (
        df.toArrow().sort_by(sort_keys).to_pylist() for df in (split_df, broadcast_df)
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert identify_languages(docs.limit(0), split_model).collect() == []


def test_classifies_unseen_texts_regardless_of_case_and_symbols(spark, model):
    rows = [
        (doc_id, text.title().replace(" ", "!! #"), lang)
        for doc_id, text, lang in make_labelled_rows(15, 50, 5)
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert len(predictions) == 150 and all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(16)
    text = generate_text(rng, 2000, "north") + " " + generate_text(rng, 9000, "south")
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, {1: text}), model), "lang_pred"
    ) == [("south",)]


def test_rejects_unknown_language_despite_high_score(spark, model):
    texts = [
        generate_text(random.Random(17), 5),
        "Это обычный текст о погоде",
        "確認してください",
        "xkj vxm jjkv",
        "42",
        "",
        None,
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, dict(enumerate(texts))), model
    ).withColumn("known", is_recognised(0.8))
    _, scores, recognised_flags = zip(
        *collect_sorted_rows(predictions_df, "doc_id", "score", "known")
    )
    assert recognised_flags == (True, *[False] * 6) and max(scores[1:]) > 0.8


def test_breaks_ties_alphabetically(spark):
    docs = create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert (
        collect_sorted_rows(
            identify_languages(docs, fit_languages(docs)), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )


def test_handles_edge_cases(spark, model):
    predictions = collect_sorted_rows(
        identify_languages(create_edge_case_df(spark), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions[:5] == [(doc_id, "und", 0) for doc_id in range(5)]
    assert all(
        lang in SYLLABLES and 1 / 3 <= score <= 1 for _, lang, score in predictions[5:]
    )
    assert [lang for _, lang, _ in predictions[10:]] == ["north"] * 7


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = create_documents_df(spark, [])
    predictions_df = identify_languages(
        create_documents_df(spark, {1: "text"}), fit_languages(empty_df)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert identify_languages(empty_df, model).collect() == []
