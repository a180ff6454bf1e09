"""Exact batch encoding with a trained tokenizer.

Texts are split into segments at boundaries that no token can cross, mostly between words. The segments are
grouped into batches of equal byte size, so a very long text spans many batches and short texts share one. Only
segments missing from the worker's cache are sent to the tokenizer library, which is several times faster than
passing it whole texts. Tokenizers with no known safe split points receive whole texts.
"""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tieout.llm.arrays import (
    to_binary_array,
    find_sorted,
    flatten_bytes,
    sizes_to_offsets,
)
from tieout.llm.batches import BATCH_BYTES

ID_BYTES = 4

# Size limit of each worker's cache of segments and their token ids.
_MEMORY_BYTES = 48 * 2**20

# Limit the segments per call, since the library holds about a kilobyte for each result.
_PIECES_PER_CALL = 512

# Final UTF-8 bytes of the non-ASCII whitespace characters.
_WHITESPACE_FINAL_BYTES = [*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def _build_byte_mask(byte_values: bytes | list[int] | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_VISIBLE_FINAL_BYTE_MASK = _build_byte_mask(
    [*range(0x21, 0x7F), *range(0x80, 0xC0)]
) & ~_build_byte_mask(_WHITESPACE_FINAL_BYTES)
_VISIBLE_LEAD_BYTE_MASK = _build_byte_mask(range(0xC3, 0xE0))
_ASCII_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_encoder(path: str, batch_bytes: int = BATCH_BYTES) -> Encoder:
    """Load a ``tokenizers`` .json or ``sentencepiece`` .model file. Only the driver needs access to the file."""
    encoder_classes = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}
    if (suffix := Path(path).suffix) not in encoder_classes:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    return encoder_classes[suffix](Path(path).read_bytes(), batch_bytes)


class _PieceCache:
    """Per-worker cache of segments and their token ids, in insertion order with a sorted hash index."""

    def __init__(self):
        self._pieces = self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.int64)
        self._places = np.empty(0, np.int32)

    def ids_of(
        self,
        distinct_segments: pa.Array,
        encode: Callable[[np.ndarray], Iterator[pa.Array]],
    ) -> pa.Array:
        """Return the token ids of each segment, calling ``encode`` only for cache misses."""
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, segments), np.int64, len(segments))
        hash_order = np.argsort(hashes)
        slots = np.full(len(segments), -1)
        match_idx = find_sorted(self._hashes, hashes[hash_order])
        hits = hash_order[match_idx >= 0]
        hit_slots = self._places[match_idx[match_idx >= 0]]
        slots[hits] = np.where(
            pc.equal(self._pieces.take(hit_slots), distinct_segments.take(hits)),
            hit_slots,
            -1,
        )

        misses = hash_order[slots[hash_order] < 0]
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, *encode(segments[misses])])
        self._pieces = pa.concat_arrays(
            [self._pieces, distinct_segments.take(misses).cast(pa.binary())]
        )
        pos = np.searchsorted(self._hashes, hashes[misses])
        self._hashes, self._places = np.insert(
            self._hashes, pos, hashes[misses]
        ), np.insert(self._places, pos, slots[misses])
        ids = self._ids.take(slots)
        self._make_room()
        return ids

    def _make_room(self) -> None:
        """Evict the newest quarter until the cache fits. Common segments are seen first, so the newest are rarest."""
        while self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            new_size = len(self._pieces) * 3 // 4
            self._pieces, self._ids, keep_mask = (
                self._pieces[:new_size],
                self._ids[:new_size],
                self._places < new_size,
            )
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )


class Encoder(ABC):
    """Produces the same token ids as the underlying library, without added special tokens, truncation or padding."""

    # It is safe to split before a byte in ``_spaces`` that follows a visible character, and before a
    # punctuation byte in ``_marks`` that follows an ASCII letter.
    _spaces = b""
    _marks = b""

    def __init__(self, model: bytes, batch_bytes: int):
        self._model = model
        self._batch_bytes = batch_bytes
        self._memory = _PieceCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without assembling its token ids."""
        counts = np.zeros(len(texts), np.int64)
        for _, _, tokens_per_text in self._encoded_batches(texts):
            counts += tokens_per_text
        return counts

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        counts = np.zeros(len(texts), np.int64)
        id_chunks = [np.empty(0, np.uint8)]
        for distinct_ids, codes, tokens_per_text in self._encoded_batches(texts):
            counts += tokens_per_text
            id_chunks.append(flatten_bytes(distinct_ids.take(codes))[0])
        return to_binary_array(
            np.concatenate(id_chunks), sizes_to_offsets(counts * ID_BYTES)
        ).cast(pa.binary())

    @abstractmethod
    def _library_ids(self, segments: list[str]) -> list[list[int]]: ...

    def _prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[2:]`` of the bytes at which a segment may start."""
        prev2 = data[:-2]
        prev = data[1:-1]
        current = data[2:]
        after_visible = _VISIBLE_FINAL_BYTE_MASK.take(
            prev
        ) | _VISIBLE_LEAD_BYTE_MASK.take(prev2)
        is_space = _build_byte_mask(self._spaces).take(current)
        is_punct = _build_byte_mask(self._marks).take(current)
        return after_visible & is_space | _ASCII_LETTER_MASK.take(prev) & is_punct

    def _piece_bounds(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the segment offsets of each batch. Bytes after the last split point carry over to the next batch."""
        start = 0
        for low in range(0, len(data) + 1, self._batch_bytes):
            high = low + self._batch_bytes
            scan_start = max(low, 2)
            is_split = np.zeros(self._batch_bytes, bool)
            is_safe = self._safe_cuts(data[scan_start - 2 : high])
            is_split[scan_start - low :][: len(is_safe)] = is_safe
            is_split[offsets[(offsets >= max(low, 1)) & (offsets < high)] - low] = True
            if len(ends := np.flatnonzero(is_split) + low):
                yield np.concatenate([[start], ends])
                start = ends[-1]

    def _encoded_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield, per batch, the distinct segments' token ids, each segment's dictionary code and tokens per text."""
        data, offsets = flatten_bytes(self._prepare(texts))
        for bounds in self._piece_bounds(data, offsets):
            segments = to_binary_array(data, bounds).dictionary_encode()
            ids = self._memory.ids_of(segments.dictionary, self._packed_ids)
            codes = segments.indices.to_numpy()
            token_offsets = sizes_to_offsets(
                (pc.binary_length(ids).to_numpy() // ID_BYTES).take(codes)
            )
            yield ids, codes, np.diff(
                token_offsets[np.searchsorted(bounds, offsets.clip(max=bounds[-1]))]
            )

    def _packed_ids(self, segments: np.ndarray) -> Iterator[pa.Array]:
        for i in range(0, len(segments), _PIECES_PER_CALL):
            id_lists = self._library_ids(
                [
                    seg.decode(errors="replace")
                    for seg in segments[i : i + _PIECES_PER_CALL]
                ]
            )
            offsets = sizes_to_offsets(
                np.fromiter(map(len, id_lists), np.int64) * ID_BYTES
            )
            yield to_binary_array(
                np.fromiter(chain.from_iterable(id_lists), "<u4"), offsets
            ).cast(pa.binary())


class _JsonEncoder(Encoder):
    def __init__(self, model: bytes, batch_bytes: int):
        super().__init__(model, batch_bytes)
        config = json.loads(model)
        whitespace = " \t\r\n"
        punctuation = ".,;:!?"
        pre_tokenizer = config["pre_tokenizer"] or {}
        # The byte-level regex starts a new match at each of these split points and never looks across one.
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        added_token_spans_split = any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(whitespace + punctuation)
            for token in config["added_tokens"]
        )
        if is_byte_level and not modifies_text and not added_token_spans_split:
            self._spaces = whitespace.encode()
            self._marks = punctuation.encode()

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _library_ids(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]


class _SentencePieceEncoder(Encoder):
    def __init__(self, model: bytes, batch_bytes: int):
        super().__init__(model, batch_bytes)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = processor.id_to_piece(list(range(len(processor))))
        only_adds_prefix_space = processor.normalize(" A  ﬁ ") == "▁▁A▁▁ﬁ▁"
        if only_adds_prefix_space and not any(
            "▁" in piece.lstrip("▁") for piece in vocabulary
        ):
            self._spaces = b" "

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def _prepare(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's implicit prefix space to each non-empty text, so every segment starts with a space."""
        if not self._spaces:
            return texts
        texts = texts.cast(pa.string())
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )

    def _library_ids(self, segments: list[str]) -> list[list[int]]:
        texts = [segment[len(self._spaces) :] for segment in segments]
        encoded = self._processor.encode(texts, num_threads=1) if texts else []
        # The model restores each segment's prefix space, unless stripping it left the segment empty.
        return [
            ids if text else [self._processor.piece_to_id("▁")]
            for text, ids in zip(texts, encoded)
        ]
