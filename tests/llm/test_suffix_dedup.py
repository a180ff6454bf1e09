"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import random
import string
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import spark_settings
from tieout.llm.suffix_dedup import remove_repeated_passages
from tieout.llm.suffix_sort import sort_suffixes


def reference_passage_dedup(rows, min_bytes):
    rows, first_doc_by_window, results = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        [],
    )
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(text) - min_bytes + 1):
            first_doc_by_window.setdefault(text[offset : offset + min_bytes], doc_id)
    for doc_id, text in rows:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[offset : offset + min_bytes]] < doc_id
            ):
                duplicate_mask[offset : offset + min_bytes] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                list(zip(span_bounds[::2], span_bounds[1::2])),
                deduped_bytes,
            )
        )
    return sorted(results, key=repr)


def run_passage_dedup(docs_df, **kwargs):
    rows = remove_repeated_passages(docs_df, **kwargs).collect()
    return sorted(
        (
            (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
            for row in rows
        ),
        key=repr,
    )


def make_texts_with_shared_passages():
    rng = random.Random(6)
    passages = [generate_text(rng, 40, "south") for _ in range(6)] + [
        "a" * 700,
        "ab" * 90,
        "again " * 80,
        "\x00" * 70,
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(60) :][: rng.randrange(40, 90)],
                generate_text(rng, 9),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *passages,
        *[
            "".join(sample_fragment() for _ in range(rng.randrange(5)))
            for _ in range(120)
        ],
    ]
    texts += texts[-10:]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-3))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [b"\x00", b"a", b"\xff", b"ab" * 9, b"a" * 30, b"the quick brown fox "]
        )
    ).map(b"".join),
    st.integers(2, 50),
    st.sampled_from([0, 8, 16, 64]),
)
def test_sort_suffixes_returns_sorted_array_and_run_starts(text, depth, shallow_depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffix_array, run_starts = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, depth, shallow_depth
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts.tolist() and prefixes == sorted(prefixes)
    assert np.diff(run_starts, append=len(starts)).tolist() == [
        len(list(run)) for _, run in groupby(prefixes)
    ]


@pytest.mark.parametrize(
    "parameters",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "bucket_bytes": 300, "common_documents": 3},
        {"min_bytes": 13, "common_documents": 25},
        {"min_bytes": 2},
        {"min_bytes": 301},
    ],
    ids=str,
)
def test_removes_only_passages_found_in_earlier_documents(spark, parameters):
    rows = make_texts_with_shared_passages()
    with spark_settings(spark, SMALL_BATCH_CONF):
        assert run_passage_dedup(
            create_documents_df(spark, rows, 6), **parameters
        ) == reference_passage_dedup(rows, parameters["min_bytes"])


def test_match_requires_min_length_and_different_document(spark):
    passage = string.ascii_letters[:50]
    rows = [
        (1, passage + "|" + passage),
        (2, "<" + passage + ">"),
        (3, passage[:49]),
        (4, passage[49:] + passage[1:]),
    ]
    actual = run_passage_dedup(create_documents_df(spark, rows, 1))
    assert [spans for _, _, spans, _ in actual] == [[], [(1, 51)], [], []] and actual[
        1
    ][3] == b"<>"


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(8)
    long_text = generate_text(rng, 60_000)
    text_a = generate_text(rng, 30)
    text_b = generate_text(rng, 30)
    rows = [
        (1, long_text),
        (2, f"{long_text[7:200_000]} {text_a} {long_text[-99:]}"),
        (3, text_a),
        (3, text_a),
        (3, text_b),
    ]
    rows += [(None, text_a), (4, None), (2**63 - 1, text_b)]
    assert run_passage_dedup(
        with_conflicting_columns(create_documents_df(spark, rows))
    ) == reference_passage_dedup(rows, 50)


def test_handles_empty_input_and_texts_below_min_length(spark):
    assert run_passage_dedup(create_documents_df(spark, [])) == []
    short_docs_df = create_documents_df(spark, [(1, "a" * 30), (2, "a" * 30)], 1)
    assert run_passage_dedup(short_docs_df) == [
        (doc_id, 30, [], b"a" * 30) for doc_id in (1, 2)
    ]
