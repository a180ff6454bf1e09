"""Tests for SimHash near-duplicate detection, checked against a naive SimHash and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_df,
    generate_text,
    reference_connected_components,
)
from tests.support import collect_sorted_rows, spark_settings
from tieout.llm.simhash import (
    build_block_masks,
    find_near_duplicates,
    with_fingerprints,
)
from tieout.llm.survivors import filter_kept_documents


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def make_near_duplicate_chains():
    """Generate chains of near-duplicates in which each text differs from the previous one by a single word."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "two words", "a b c d e"]
    for length in (30, 120, 400):
        words = generate_text(rng, length).split()
        for _ in range(50):
            words[rng.randrange(length)] = generate_text(rng, 1)
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(4, 1024), (4, 3), (0, 3)])
def test_components_match_brute_force(spark, max_distance, tile_rows):
    texts = make_near_duplicate_chains()
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    with spark_settings(spark, SMALL_BATCH_CONF):
        actual = find_near_duplicates(
            create_documents_df(spark, texts),
            max_distance=max_distance,
            tile_rows=tile_rows,
        ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        reference_connected_components(texts, edges).items()
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([0, 10**6, 10**8, 10**10, 10**12]),
)
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(
    flipped_bits, num_fingerprints
):
    xor_diff = sum(1 << bit for bit in flipped_bits)
    assert any(mask & xor_diff == 0 for mask in build_block_masks(4, num_fingerprints))


def test_blocking_key_length_grows_with_corpus_size():
    min_key_bits = [
        min((mask % 2**64).bit_count() for mask in build_block_masks(4, 10**exponent))
        for exponent in (5, 8, 10, 12)
    ]
    assert min_key_bits == [12, 20, 27, 32]


def test_fingerprint_uses_all_shingles_of_long_text(spark):
    text = "same words again here " * 9000 + "other ones follow them " * 9100
    ((actual,),) = collect_sorted_rows(
        with_fingerprints(create_documents_df(spark, {1: text})), "fingerprint"
    )
    assert actual % 2**64 == fingerprint(text)


def test_handles_edge_cases(spark):
    docs = create_edge_case_df(spark)
    result_df = find_near_duplicates(docs)
    assert collect_sorted_rows(
        result_df.where("not kept"), "doc_id", "fingerprint", "component_id"
    ) == [(n, 0, 0) for n in (1, 2, 3)]
    kept_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            filter_kept_documents(docs, result_df), "doc_id"
        )
    ]
    assert kept_ids == [0, *range(4, 10), 99, 100, 101, 101, None, None]


def test_prefers_non_null_id(spark):
    result_df = find_near_duplicates(
        create_documents_df(spark, [(None, "a"), (7, "A")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id", "kept") == [
        (7, 7, True),
        (None, 7, False),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
