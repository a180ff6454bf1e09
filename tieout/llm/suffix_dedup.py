"""Substring deduplication with suffix arrays: remove passages that also occur in an earlier document.

The suffixes of all texts are partitioned into buckets of bounded size, so that suffixes with the same prefix are
co-located (see ``fragments``). A task builds each bucket's suffix array by deep-shallow sorting (see
``suffix_sort``). Adjacent suffixes with a long enough common prefix form a run, and every suffix that is not from
the run's earliest document is marked for removal. The marks are joined back to their documents and the marked
bytes are removed. Hashes are only used for routing and pruning; every match is verified on the actual bytes.

Two steps limit bucket skew however repetitive the corpus is. A map-side combine shuffles only the earliest
document's copies of identical fragments. Anchors that sampling shows to be common, such as those of a licence
line, are not used for routing: their suffixes are partitioned by their full prefix instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    slice_by_size,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from tieout.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    rebatch_by_key,
    with_arrow_columns,
)
from tieout.llm.fragments import TextFragmenter, TextCompressor
from tieout.llm.suffix_sort import sort_suffixes
from tieout.operators.sizing import get_shuffle_partitions

_MAX_MATCH_BYTES = 60_000
_FRAGMENT_BATCH_BYTES = 16 * 2**20
_SUFFIX_BATCH_SIZE = 2**16

# Sample hits needed for an anchor to count as common, and a cap beyond which common anchors are routed normally.
_SAMPLE_HITS = 20
_MAX_COMMON_ANCHORS = 1_000_000

# Number and length (in characters) of the snippets used to prime the compressor.
_NUM_SNIPPETS = 256
_SNIPPET_LENGTH = 500

# Each shuffle row is either a bucket's compressed fragments (``parcel``) or a pass-through removal mark.
_SHUFFLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "parcel": pa.binary(),
        "doc_id": pa.int64(),
        "mark": pa.int64(),
    }
)


def _compute_checksums(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    checksums = [
        crc32(data[start:end])
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    return np.array(checksums, np.int64) & 0xFFFF


def _marks(starts: np.ndarray, sizes: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Encode each byte range to remove as one integer. The checksum disambiguates rows that share an id."""
    return starts << 32 | sizes << 16 | checksums


def _deduplicate_texts(
    fragments: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each fragment's index into them, and the smallest ``doc_id`` per text."""
    encoded = fragments["text"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, fragments["doc_id"].to_numpy())
    return encoded.dictionary, codes, min_doc_ids


def _to_shuffle_batch(**columns: np.ndarray | pa.Array | list[bytes]) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SHUFFLE_SCHEMA
        ],
        _SHUFFLE_SCHEMA,
    )


def _combine_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the fragments to shuffle, and marks for exact duplicates of an earlier document's fragment in the batch."""
    _, codes, min_doc_ids = _deduplicate_texts(fragments)
    is_duplicate = fragments["doc_id"].to_numpy() > min_doc_ids[codes]
    duplicates = fragments.filter(is_duplicate)
    data, offsets = flatten_bytes(duplicates["text"])
    sizes = np.diff(offsets)
    marks = _marks(
        duplicates["start"].to_numpy(),
        sizes,
        _compute_checksums(data.tobytes(), offsets[:-1], sizes),
    )
    return fragments.filter(~is_duplicate), _to_shuffle_batch(
        doc_id=duplicates["doc_id"], mark=marks
    )


def _fragment_documents(cutter: TextFragmenter, batches: Batches) -> Batches:
    """Yield the fragments of a partition's documents in batches large enough to combine and compress well."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for fragments in cutter.cut(batch["doc_id"].to_numpy(), batch["text"]):
            buffer.append(fragments)
            if (
                buffered_bytes := buffered_bytes + fragments.nbytes
            ) >= _FRAGMENT_BATCH_BYTES:
                buffer = [pa.concat_batches(buffer)]
                buffered_bytes = 0
                yield buffer.pop()
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_fragments(
    cutter: TextFragmenter,
    packer: TextCompressor,
    buckets: int,
    fragments: pa.RecordBatch,
) -> Batches:
    def compress_by_bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket_ids, payloads = packer.to_parcels(batch, cutter.routes(batch) % buckets)
        return _to_shuffle_batch(bucket=bucket_ids, parcel=payloads)

    fragments, marks = _combine_fragments(fragments)
    is_common = cutter.has_common_anchor(fragments)
    common_fragments = fragments.filter(is_common)
    fragments = fragments.filter(~is_common)
    yield from (marks, compress_by_bucket(fragments))
    for chunk in slice_by_size(
        cutter.windows(common_fragments["text"]), _SUFFIX_BATCH_SIZE
    ):
        windows, marks = _combine_fragments(
            cutter.one_per_window(common_fragments[chunk])
        )
        yield from (marks, compress_by_bucket(windows))


def _bucket_fragments(
    tools: Broadcast[tuple[TextFragmenter, TextCompressor]],
    buckets: int,
    batches: Batches,
) -> Batches:
    fragmenter, compressor = tools.value
    return chain.from_iterable(
        map(
            partial(_pack_fragments, fragmenter, compressor, buckets),
            _fragment_documents(fragmenter, batches),
        )
    )


def _mark_repeats(cutter: TextFragmenter, fragments: pa.RecordBatch) -> Batches:
    """Sort the suffixes of the distinct texts and mark the byte ranges that also occur in an earlier document."""
    texts, codes, min_doc_ids = _deduplicate_texts(fragments)
    (data, offsets), window_counts = flatten_bytes(texts), cutter.windows(texts)
    suffix_array, run_starts = sort_suffixes(
        data, concat_ranges(offsets[:-1], window_counts), cutter.length
    )
    min_id_by_position = np.repeat(min_doc_ids, np.diff(offsets))
    min_id_by_run = np.minimum.reduceat(min_id_by_position[suffix_array], run_starts)
    min_id_by_position[suffix_array] = np.repeat(
        min_id_by_run, np.diff(run_starts, append=len(suffix_array))
    )

    doc_ids = fragments["doc_id"].to_numpy()
    shifts = fragments["start"].to_numpy() - offsets[codes]
    for chunk in slice_by_size(window_counts[codes], 16 * _SUFFIX_BATCH_SIZE):
        positions = concat_ranges(offsets[codes[chunk]], window_counts[codes[chunk]])
        rows = np.repeat(
            np.arange(chunk.start, chunk.stop), window_counts[codes[chunk]]
        )
        duplicates = np.flatnonzero(min_id_by_position[positions] < doc_ids[rows])
        # Merge consecutive windows of the same fragment into one mark.
        mark_starts, counts = find_runs(
            duplicates + rows[duplicates] - np.arange(len(duplicates))
        )
        positions = positions[duplicates[mark_starts]]
        rows = rows[duplicates[mark_starts]]
        sizes = counts + cutter.length - 1
        marks = _marks(
            positions + shifts[rows],
            sizes,
            _compute_checksums(data.tobytes(), positions, sizes),
        )
        yield pa.record_batch({"doc_id": doc_ids[rows], "mark": marks})


def _search_bucket(cutter: TextFragmenter, fragments: pa.RecordBatch) -> Batches:
    fragments = fragments.filter(cutter.may_match(fragments))
    routing_keys = cutter.routes(fragments)
    sort_order = np.argsort(routing_keys)
    fragments, (starts, sizes) = fragments.take(sort_order), find_runs(
        routing_keys[sort_order]
    )
    for chunk in slice_by_size(
        np.add.reduceat(cutter.windows(fragments["text"]), starts), _SUFFIX_BATCH_SIZE
    ):
        yield from _mark_repeats(
            cutter, fragments.slice(starts[chunk.start], sizes[chunk].sum())
        )


def _find_repeats(
    tools: Broadcast[tuple[TextFragmenter, TextCompressor]], batches: Batches
) -> Batches:
    fragmenter, compressor = tools.value
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["mark"].is_valid()).select(["doc_id", "mark"])
        batch = batch.filter(batch["parcel"].is_valid())
        for start, size in zip(*find_runs(batch["bucket"].to_numpy())):
            yield from _search_bucket(
                fragmenter,
                compressor.from_parcels(batch["parcel"].slice(start, size).to_pylist()),
            )


def _extract_anchors(cutter: TextFragmenter, batches: Batches) -> Batches:
    for fragments in _fragment_documents(cutter, batches):
        yield pa.record_batch(
            {"doc_id": fragments["doc_id"], "anchor": cutter.anchors(fragments)}
        )


def _find_common_anchors(
    texts: DataFrame, cutter: TextFragmenter, common_documents: int
) -> np.ndarray:
    """Return the sorted anchors estimated to be in ``common_documents`` or more documents. Errors only affect speed."""
    fraction = min(1.0, _SAMPLE_HITS / common_documents)
    extract_anchors = partial(_extract_anchors, cutter)
    sampled_anchors = map_batches(
        texts.sample(fraction, seed=0), extract_anchors, "doc_id bigint, anchor bigint"
    ).distinct()
    common_anchors = (
        sampled_anchors.groupBy("anchor")
        .count()
        .where(F.col("count") >= fraction * common_documents)
    )
    top_anchors = (
        common_anchors.orderBy(F.desc("count"), "anchor")
        .limit(_MAX_COMMON_ANCHORS)
        .select("anchor")
    )
    return np.sort(top_anchors.toArrow()["anchor"].to_numpy())


def _build_compressor(texts: DataFrame) -> TextCompressor:
    snippets = texts.select(F.left("text", F.lit(_SNIPPET_LENGTH))).take(_NUM_SNIPPETS)
    return TextCompressor("".join(snippet or "" for (snippet,) in snippets).encode())


def _compress_texts(
    tools: Broadcast[tuple[TextFragmenter, TextCompressor]], texts: pa.Array
) -> dict[str, pa.Array]:
    _, compressor = tools.value
    return {
        "text": pa.array(
            [
                compressor.compress(text.as_py() or b"")
                for text in texts.cast(pa.binary())
            ],
            pa.binary(),
        )
    }


def _marks_to_spans(text: bytes, marks: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent marked byte ranges into (start, end) spans."""
    marks = np.sort(marks)
    starts, sizes = marks >> 32, marks >> 16 & 0xFFFF
    matches_text = (starts + sizes <= len(text)) & (
        _compute_checksums(text, starts, sizes) == marks & 0xFFFF
    )
    starts, max_ends = starts[matches_text], np.maximum.accumulate(
        (starts + sizes)[matches_text]
    )
    gaps = starts[1:] > max_ends[:-1]
    return np.column_stack(
        [
            np.append(starts[:1], starts[1:][gaps]),
            np.append(max_ends[:-1][gaps], max_ends[-1:]),
        ]
    )


def _iter_cleaned_texts(
    packer: TextCompressor, compressed: pa.Array, marks: pa.Array
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    for value, doc_marks in zip(compressed, marks):
        text = packer.decompress(value.as_py())
        spans = (
            _marks_to_spans(text, doc_marks.values.to_numpy())
            if doc_marks.is_valid
            else np.empty((0, 2), np.int64)
        )
        bounds = [0, *spans.ravel().tolist(), len(text)]
        yield len(text), spans, b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )


def _remove_marked_spans(
    tools: Broadcast[tuple[TextFragmenter, TextCompressor]], batches: Batches
) -> Batches:
    _, compressor = tools.value
    for batch in batches:
        for chunk in slice_by_size(batch["n_bytes"].to_numpy(), BATCH_BYTES):
            sizes, spans, cleaned_texts = zip(
                *_iter_cleaned_texts(
                    compressor, batch["text"][chunk], batch["marks"][chunk]
                )
            )
            bounds = pa.StructArray.from_arrays(
                list(np.vstack(spans).T), ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "spans": pa.ListArray.from_arrays(
                        sizes_to_offsets(list(map(len, spans))).astype(np.int32), bounds
                    ),
                    "kept": pa.array(cleaned_texts, pa.binary()),
                }
            )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 2 * 2**20,
    common_documents: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``end``) and remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller id. Substrings never cross documents and are matched against the original input, so a
    passage's first occurrence is kept. ``kept`` is binary because a span may end inside a multi-byte character.
    The other two parameters do not affect the result: each bucket gets the suffixes of about ``bucket_bytes`` of
    text, and an anchor found in about ``common_documents`` or more documents is spread across all buckets.

    A null text is treated as empty, and a long text is fragmented in chunks. Rows that share an id, such as
    duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from matching and
    left intact. Other columns are ignored.
    """
    if not 2 <= min_bytes <= _MAX_MATCH_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {_MAX_MATCH_BYTES}.")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts_with_id = texts.where("doc_id is not null")
    total_bytes = texts_with_id.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = (total_bytes // bucket_bytes // num_partitions + 1) * num_partitions
    fragmenter = TextFragmenter.for_corpus(min_bytes, total_bytes)
    fragmenter = replace(
        fragmenter,
        common=_find_common_anchors(texts_with_id, fragmenter, common_documents),
    )
    tools = spark.sparkContext.broadcast((fragmenter, _build_compressor(texts)))

    schema = "bucket bigint, parcel binary, doc_id bigint, mark bigint"
    # Sort the input so that a task retried after executor loss produces identical shuffle output for every bucket.
    bucketed = (
        map_batches(
            texts_with_id.sortWithinPartitions("doc_id", "text"),
            partial(_bucket_fragments, tools, num_buckets),
            schema,
        )
        .withColumn(
            "bucket",
            F.coalesce("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))).cast(
                "int"
            ),
        )
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    marks = map_batches(
        bucketed, partial(_find_repeats, tools), "doc_id bigint, mark bigint"
    )
    marks_by_doc = (
        marks.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("mark").alias("marks"))
    )

    texts_with_size = texts.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0))
    )
    compressed = with_arrow_columns(
        texts_with_size, ["text"], partial(_compress_texts, tools), "text binary"
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(
        compressed.join(marks_by_doc, "doc_id", "left"),
        partial(_remove_marked_spans, tools),
        schema,
    )
