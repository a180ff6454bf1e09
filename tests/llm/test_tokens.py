"""Tests for token counting and sequence packing against the tokenizer libraries run on unsplit texts."""

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows, spark_settings
from tieout.llm import tokenizer
from tieout.llm.packing import assemble_sequences, pack_documents
from tieout.llm.token_counts import count_tokens
from tieout.llm.tokenizer import load_encoder, get_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
VOCABULARIES = [BYTE_LEVEL, "word_bpe_49k.json", "piece_bpe_32k.model"]

EDGE_CASE_FRAGMENTS = [
    *"aZ9.,!?;:'é à\n\r\t\u0085  　 ▁確",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<s>",
]


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return cache(lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids)


@cache
def encoder_with_tiny_batches(name):
    return load_encoder(get_tokenizer_path(name), batch_bytes=7)


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text(max_size=9)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
def test_splitting_texts_preserves_token_ids(name, texts):
    expected = [library(name)(text or "") for text in texts]
    encoder = encoder_with_tiny_batches(name)
    batch = pa.array(texts, pa.string())
    assert list(map(unpack, encoder.encode(batch).to_pylist())) == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 400)
    text = generate_text(random.Random(1), 2000)
    (ids,) = (
        load_encoder(get_tokenizer_path(BYTE_LEVEL), batch_bytes=500)
        .encode(pa.array([text]))
        .to_pylist()
    )
    assert unpack(ids) == library(BYTE_LEVEL)(text)


def test_load_encoder_rejects_unknown_file_format():
    with pytest.raises(ValueError, match="neither"):
        load_encoder(os.devnull)


def test_edge_case_token_counts_match_reference_tokenizer(spark):
    counts_df = count_tokens(create_edge_case_df(spark), get_tokenizer_path(BYTE_LEVEL))
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(library(BYTE_LEVEL)(text)), "mine")
        for doc_id, text in texts
    ]
    assert Counter(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "score")
    ) == Counter(expected)


def test_concatenated_pieces_reconstruct_documents(spark):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[generate_text(rng, rng.randrange(60)) for _ in range(40)],
            ]
        )
    )
    with spark_settings(spark, SMALL_BATCH_CONF):
        pieces_df = pack_documents(
            create_documents_df(spark, texts, 5),
            get_tokenizer_path(BYTE_LEVEL),
            32,
            separator_id=0,
        )
        rows = pieces_df.orderBy("sequence_id", "offset").collect()

    token_stream = []
    tokens_by_doc = defaultdict(list)
    for piece in rows:
        assert (piece.sequence_id, piece.offset) == divmod(
            len(token_stream), 32
        ) and piece.offset + piece.length <= 32
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(unpack(piece.ids)),
        )
        token_stream += unpack(piece.ids)
        tokens_by_doc[piece.doc_id] += unpack(piece.ids)
    assert tokens_by_doc == {
        doc_id: [*library(BYTE_LEVEL)(text or ""), 0] for doc_id, text in texts.items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in rows)

    sequences = (
        assemble_sequences(pieces_df, 32, padding_id=-1)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token_id
        for sequence in sequences
        for token_id in sequence.input_ids[: sequence.n_tokens]
    ] == token_stream
    assert [
        boundary.doc_id for sequence in sequences for boundary in sequence.boundaries
    ] == [row.doc_id for row in rows]


@pytest.mark.parametrize(
    ("documents_count", "padded"), [(11, [0, 0, 0, 9, 9, 9, 9, 9]), (12, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, documents_count, padded
):
    pieces_df = pack_documents(
        create_documents_df(spark, dict.fromkeys(range(documents_count))),
        get_tokenizer_path(BYTE_LEVEL),
        8,
        0,
    )
    assert collect_sorted_rows(
        assemble_sequences(pieces_df, 8, 9), "sequence_id", "input_ids"
    ) == [(0, [0] * 8), (1, padded)]


def test_packs_all_edge_case_rows_without_shuffling_tokens(spark):
    pieces_df = pack_documents(
        create_edge_case_df(spark), get_tokenizer_path(BYTE_LEVEL), 1024, 0
    )
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        expected[doc_id] += len(library(BYTE_LEVEL)(text or "")) + 1
    assert (
        dict(collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))) == expected
    )
    *full_sequences, _ = collect_sorted_rows(
        pieces_df.groupBy("sequence_id").sum("length")
    )
    assert full_sequences == [
        (sequence_id, 1024) for sequence_id in range(len(full_sequences))
    ]
    assert "SortMergeJoin" not in get_physical_plan(pieces_df)


def test_empty_input_returns_no_counts_or_pieces(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path(BYTE_LEVEL)
        ).collect()
        == []
    )
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(BYTE_LEVEL), 8, 0
        ).collect()
        == []
    )
