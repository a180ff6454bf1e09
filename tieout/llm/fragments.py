"""Minimizer-based partitioning of a corpus's suffixes, so that suffixes with the same prefix share a bucket.

A *window* is a suffix's prefix of the minimum match length. Its *anchor* is its minimizer: the short substring with
the smallest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Equal windows have the same anchor, and so do most adjacent ones. A run of such windows is shuffled as one
*fragment* of the text, which costs a few bytes per suffix instead of a whole window.

A fragment table has the columns ``doc_id``, ``start`` (offset in the document), ``anchor_at`` (offset in the
fragment), ``recurs`` (1 if later windows have the anchor at a different position) and ``text``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tieout.llm.arrays import (
    to_binary_array,
    pack_prefix_keys,
    find_sorted,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    extract_substrings,
)

# Windows per chunk, sized to fit the CPU cache. A position within a chunk fits in the low bits of a hash.
_CHUNK_SIZE = 2**16
_POSITION_BITS = 18

# Approximate entropy of natural-language text.
_BITS_PER_BYTE = 2.5

_MAX_FRAGMENT_WINDOWS = 256
_NUMERIC_COLUMNS = ["doc_id", "start", "anchor_at", "recurs"]


def _hashes(keys: np.ndarray, positions: np.ndarray | slice, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position. ``keys`` is the output of ``pack_prefix_keys`` for the data."""
    state = np.uint64(width)
    for offset in range(0, width, 8):
        state = (
            state ^ keys[offset:][positions] >> 8 * max(offset + 8 - width, 0)
        ) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> 29
    return state


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _is_shared_across_documents(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_shared = np.empty(len(keys), bool)
    (starts, sizes), sorted_ids = find_runs(keys[order]), doc_ids[order]
    is_shared[order] = np.repeat(
        np.logical_or.reduceat(
            sorted_ids != np.repeat(sorted_ids[starts], sizes), starts
        ),
        sizes,
    )
    return is_shared


@dataclass(frozen=True)
class TextFragmenter:
    """Splits texts into fragments of ``length``-byte windows. Windows with a ``common`` anchor are routed individually."""

    length: int
    anchor_bytes: int
    common: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def for_corpus(cls, length: int, total_bytes: int) -> TextFragmenter:
        """Choose the shortest anchors that are rare in a corpus of this size, as shorter ones yield fewer fragments."""
        return cls(
            length,
            max(1, min(round(total_bytes.bit_length() / _BITS_PER_BYTE), length // 2)),
        )

    def windows(self, texts: pa.Array) -> np.ndarray:
        return pc.binary_length(texts).to_numpy() - self.length + 1

    def cut(self, doc_ids: np.ndarray, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield fragments that cover each window of each text exactly once."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        for chunk_start in range(0, len(data) - self.length + 1, _CHUNK_SIZE):
            chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + self.length - 1]
            num_positions = len(chunk) - self.anchor_bytes + 1
            hashes = _hashes(
                pack_prefix_keys(chunk).astype(np.uint64),
                slice(num_positions),
                self.anchor_bytes,
            )
            packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                num_positions, dtype=np.uint64
            )
            minimizers = _sliding_minimum(packed, self.length - self.anchor_bytes + 1)

            is_start = np.concatenate(
                [[True], (minimizers[1:] ^ minimizers[:-1]) >= 2**_POSITION_BITS]
            )
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(minimizers)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_start)
            fragment_counts = -(
                -np.diff(starts, append=len(minimizers)) // _MAX_FRAGMENT_WINDOWS
            )
            starts = (
                np.repeat(starts, fragment_counts)
                + concat_ranges(0, fragment_counts) * _MAX_FRAGMENT_WINDOWS
            )
            window_counts, row_idx = (
                np.diff(starts, append=len(minimizers)),
                np.searchsorted(offsets, starts + chunk_start, "right") - 1,
            )
            in_bounds = starts + chunk_start + self.length <= offsets[row_idx + 1]
            starts, window_counts, row_idx = (
                starts[in_bounds],
                window_counts[in_bounds],
                row_idx[in_bounds],
            )

            first_pos, last_pos = (
                (minimizers[idx] % 2**_POSITION_BITS).astype(np.int64)
                for idx in (starts, starts + window_counts - 1)
            )
            metadata = [
                doc_ids[row_idx],
                starts + chunk_start - offsets[row_idx],
                first_pos - starts,
                (first_pos != last_pos).astype(np.int64),
            ]
            text = extract_substrings(chunk, starts, window_counts + self.length - 1)
            yield pa.record_batch([*metadata, text], [*_NUMERIC_COLUMNS, "text"])

    def anchors(self, fragments: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_bytes(fragments["text"])
        positions = offsets[:-1] + fragments["anchor_at"].to_numpy()
        return (
            _hashes(pack_prefix_keys(data), positions, self.anchor_bytes)
            >> _POSITION_BITS
        ).astype(np.int64)

    def has_common_anchor(self, fragments: pa.RecordBatch) -> np.ndarray:
        return find_sorted(self.common, self.anchors(fragments)) >= 0

    def one_per_window(self, fragments: pa.RecordBatch) -> pa.RecordBatch:
        (data, offsets), window_counts = flatten_bytes(fragments["text"]), self.windows(
            fragments["text"]
        )
        parent_idx = np.repeat(np.arange(len(fragments)), window_counts)
        window_offsets = concat_ranges(0, window_counts)
        texts = extract_substrings(
            data,
            offsets[parent_idx] + window_offsets,
            np.full(len(parent_idx), self.length),
        )
        exploded = pa.concat_batches(
            list(self.cut(fragments["doc_id"].to_numpy()[parent_idx], texts))
        )
        return exploded.set_column(
            1,
            "start",
            pa.array(fragments["start"].to_numpy()[parent_idx] + window_offsets),
        )

    def routes(self, fragments: pa.RecordBatch) -> np.ndarray:
        """Return a partition key per fragment. Fragments that share a window get the same key."""
        partition_keys = self.anchors(fragments)
        is_common = find_sorted(self.common, partition_keys) >= 0
        data, offsets = flatten_bytes(fragments["text"].filter(is_common))
        partition_keys[is_common] = (
            _hashes(pack_prefix_keys(data), offsets[:-1], self.length) >> _POSITION_BITS
        )
        return partition_keys

    def may_match(self, fragments: pa.RecordBatch) -> np.ndarray:
        """Return a mask that is false for a bucket's fragments that provably share no window with another document.

        At least half of a window's non-anchor bytes lie on one side of the anchor. Fragments that share a window
        therefore match on the anchor plus that many bytes on one side, unless the anchor recurs in one of them.
        """
        data, offsets = flatten_bytes(fragments["text"])
        doc_ids = fragments["doc_id"].to_numpy()
        flank_bytes = (self.length - self.anchor_bytes + 1) // 2
        keys = pack_prefix_keys(np.pad(data, flank_bytes))
        positions = offsets[:-1] + fragments["anchor_at"].to_numpy()
        left_hashes, right_hashes = (
            _hashes(keys, start, self.anchor_bytes + flank_bytes)
            for start in (positions, positions + flank_bytes)
        )
        is_candidate = _is_shared_across_documents(
            left_hashes, doc_ids
        ) | _is_shared_across_documents(right_hashes, doc_ids)
        anchors = self.anchors(fragments)
        is_recurring = (
            find_sorted(
                np.unique(anchors[fragments["recurs"].to_numpy() == 1]), anchors
            )
            >= 0
        )
        is_candidate[is_recurring] = _is_shared_across_documents(
            anchors[is_recurring], doc_ids[is_recurring]
        )
        return is_candidate


@dataclass(frozen=True)
class TextCompressor:
    """Compresses text before a shuffle, at a much better ratio than the shuffle codec achieves.

    ``typical_text`` can be any sample. It is used as the zstd dictionary, which matters for payloads of only a
    few fragments.
    """

    typical_text: bytes

    @cached_property
    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(
            self.typical_text, zstandard.DICT_TYPE_RAWCONTENT
        )

    @cached_property
    def compress(self) -> Callable[[bytes | np.ndarray], bytes]:
        return zstandard.ZstdCompressor(level=5, dict_data=self._dictionary).compress

    @cached_property
    def decompress(self) -> Callable[[bytes], bytes]:
        return zstandard.ZstdDecompressor(self._dictionary).decompress

    def to_parcels(
        self, fragments: pa.RecordBatch, buckets: np.ndarray
    ) -> tuple[np.ndarray, list[bytes]]:
        """Return the distinct buckets and one compressed payload of fragments per bucket."""
        order = np.argsort(buckets, kind="stable")
        (starts, sizes), (data, offsets) = find_runs(buckets[order]), flatten_bytes(
            fragments["text"].take(order)
        )
        metadata = np.column_stack(
            [
                *(fragments[name].to_numpy()[order] for name in _NUMERIC_COLUMNS),
                np.diff(offsets),
            ]
        )
        compress_metadata = zstandard.ZstdCompressor(level=3).compress
        payloads = []
        for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
            # Delta-encode the ids and split the integers into byte planes, which compress far better than raw values.
            metadata[start + 1 : end, 0] = np.diff(metadata[start:end, 0])
            header = compress_metadata(
                metadata[start:end].astype("<i8").view(np.uint8).T.tobytes()
            )
            payloads.append(
                len(header).to_bytes(4)
                + header
                + self.compress(data[offsets[start] : offsets[end]])
            )
        return buckets[order[starts]], payloads

    def from_parcels(self, payloads: Iterable[bytes]) -> pa.RecordBatch:
        decompress_metadata = zstandard.ZstdDecompressor().decompress
        metadata_blocks = []
        text = bytearray()
        for payload in payloads:
            text_start = 4 + int.from_bytes(payload[:4])
            byte_planes = np.frombuffer(
                decompress_metadata(payload[4:text_start]), np.uint8
            )
            metadata = (
                byte_planes.reshape(8 * (len(_NUMERIC_COLUMNS) + 1), -1)
                .T.copy()
                .view("<i8")
            )
            metadata[:, 0] = metadata[:, 0].cumsum()
            metadata_blocks.append(metadata)
            text += self.decompress(payload[text_start:])
        *metadata, sizes = np.vstack(metadata_blocks).T
        return pa.record_batch(
            [*metadata, to_binary_array(text, sizes_to_offsets(sizes))],
            [*_NUMERIC_COLUMNS, "text"],
        )
