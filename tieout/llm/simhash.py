"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks, fingerprints that differ in at most ``k`` bits differ in at most ``k`` blocks. They are
therefore joined on every combination of all but ``k`` blocks, and candidate pairs are verified by Hamming distance
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). No match is missed at any scale.

Fingerprints are deduplicated before the join, skewed buckets are split into tiles whose pairs are compared in
separate tasks, and each task returns a spanning forest of its matches instead of every matching pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tieout.llm.arrays import find_runs
from tieout.llm.batches import Batches, map_batches, rebatch_by_key, with_arrow_columns
from tieout.llm.copies import collapse_duplicates, is_representative
from tieout.llm.groups import join_groups, with_connected_components
from tieout.llm.survivors import text_key
from tieout.operators.components import union_roots
from tieout.storage.scratch import materialize

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15

# Long texts are split into words one chunk at a time.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)

# The block count is increased until a bucket is expected to hold about this many unrelated fingerprints.
_TARGET_BUCKET_SIZE = 256


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    # On bytes, lower() and split() only recognise A-Z and the six ASCII whitespace characters.
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    return map(b" ".join, zip(*shifted))


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    shingles = _iter_shingles(text, shingle_words)
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Append ``fingerprint``, the SimHash whose bits are those set in over half of the shingles' XXH64 hashes.

    Words are lowercased (ASCII only) and joined by a space. A text with fewer than ``shingle_words`` words forms
    a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batch(texts: pa.Array) -> dict[str, pa.Array]:
        values = [
            _compute_fingerprint(text.as_py() or b"", shingle_words, seed)
            for text in texts.cast(pa.large_binary())
        ]
        return {"fingerprint": pa.array(values, pa.int64())}

    return with_arrow_columns(docs, ["text"], fingerprint_batch, "fingerprint bigint")


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within ``max_distance`` are equal under at least one."""
    num_blocks, max_blocks = max_distance + 1, min(max_distance + 4, _BITS)
    while (
        num_blocks < max_blocks
        and num_fingerprints >> (_BITS - _BITS * max_distance // num_blocks)
        > _TARGET_BUCKET_SIZE
    ):
        num_blocks += 1
    block_bits = [
        2 ** (_BITS * (block + 1) // num_blocks) - 2 ** (_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [
        sum(blocks) for blocks in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(distinct: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Replicate each fingerprint to every ``cell`` it is compared in: a bucket, or a tile pair of a skewed bucket."""
    masks = build_block_masks(max_distance, distinct.count())
    buckets = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    bucketed = distinct.select(
        "node", "fingerprint", F.explode(buckets).alias("bucket")
    )
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > tile_rows)
    )
    num_tiles = F.coalesce(F.ceil(F.col("members") / tile_rows), F.lit(1))
    return (
        join_groups(bucketed, materialize(skewed_buckets), "bucket", "node")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .selectExpr(
            "node",
            "fingerprint",
            "xxhash64(bucket, least(own, other), greatest(own, other)) as cell",
        )
    )


def _self_join_cells(max_distance: int, batches: Batches) -> Batches:
    """Self-join each cell and yield spanning-forest edges. Step ``n`` compares rows ``n`` apart within a cell."""
    for batch in rebatch_by_key(batches, "cell"):
        nodes = batch["node"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        starts, sizes = find_runs(batch["cell"].to_numpy())
        roots = rows = np.arange(len(batch))
        num_following = np.repeat(starts + sizes, sizes) - rows - 1
        for step in range(1, sizes.max()):
            rows = rows[num_following[rows] >= step]
            if len(
                matches := rows[
                    np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + step])
                    <= max_distance
                ]
            ):
                roots = union_roots(roots, np.stack([matches, matches + step]))
        has_edge = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_edge], "neighbour": nodes[roots[has_edge]]}
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_key`` for each input row.

    Two documents match if the Hamming distance between their full-text fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in a row's connected component, and the row with that id is kept. Pass the
    result to ``survivors.filter_kept_documents`` to get the deduplicated documents. ``tile_rows`` bounds the work
    per task and does not affect the result.

    A text that is null or has no words gets fingerprint 0 and is matched like any other. Rows that share an id are
    treated as one document, and duplicate rows get the same result. Rows with a null id are matched too; a
    component with only such rows gets a surrogate id near the maximum integer. Other columns are ignored.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}.")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
    )
    fingerprints = materialize(
        with_fingerprints(texts, shingle_words, seed).drop("text")
    )
    distinct = materialize(collapse_duplicates(fingerprints, "fingerprint", "doc_id"))
    cells = (
        _assign_cells(distinct, max_distance, tile_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    # A retried task may return a different spanning forest, so materialize all edges before using any of them.
    edges = materialize(
        map_batches(
            cells,
            partial(_self_join_cells, max_distance),
            "node bigint, neighbour bigint",
        )
    )
    components = materialize(with_connected_components(distinct, edges))
    return join_groups(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id",
        "fingerprint",
        "component_id",
        is_representative("doc_id").alias("kept"),
        "text_key",
    )
