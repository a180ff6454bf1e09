"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each document once and materializes its token ids with its offset within its partition.
The second adds the token counts of all preceding partitions to get the global offset, and splits the document
wherever it crosses a multiple of the sequence length. Tokens are never shuffled, and only the last sequence can
be short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import flatten_bytes, sizes_to_offsets
from tieout.llm.batches import Batches, batch_by_bytes, map_batches, with_arrow_columns
from tieout.llm.groups import with_partition_offsets
from tieout.llm.tokenizer import ID_BYTES, load_encoder
from tieout.storage.scratch import materialize


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, separator_id: int
) -> DataFrame:
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_path))
    separator = separator_id.to_bytes(ID_BYTES, "little")

    def encode_partition(batches: Batches) -> Batches:
        token_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in batch_by_bytes(batch["text"]):
                ids = pc.binary_join_element_wise(
                    encoder.value.encode(texts), separator, b""
                )
                offsets = token_offset + sizes_to_offsets(
                    pc.binary_length(ids).to_numpy() // ID_BYTES
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(ids)],
                        "ids": ids,
                        "doc_tokens": np.diff(offsets),
                        "in_part": offsets[:-1],
                    }
                )
                token_offset = offsets[-1]
                doc_ids = doc_ids[len(ids) :]

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    encoded = map_batches(
        texts,
        encode_partition,
        "doc_id bigint, ids binary, doc_tokens bigint, in_part bigint",
    )
    return encoded.withColumn("part", F.spark_partition_id())


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, separator_id: int
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` tokens in total. A
    segment holds ``length`` of them beginning at ``start``, stored in ``ids`` as little-endian unsigned 32-bit
    integers, and is located at ``offset`` in ``sequence_id``. Documents are packed in input partition and row order.

    A null or empty text yields only the separator, and a long text spans multiple sequences. Every row is packed,
    including duplicates, and a null ``doc_id`` stays null. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    offsets_df = with_partition_offsets(
        materialize(_tokenize_documents(docs, tokenizer_path, separator_id)),
        F.col("doc_tokens"),
    )
    doc_start = F.col("part_start") + F.col("in_part")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *[
            F.call_function("div", position, F.lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        ]
    )
    sequence_start = F.col("sequence_id") * sequence_length
    start = F.greatest(doc_start, sequence_start)
    end = F.least(doc_end, sequence_start + sequence_length)
    ids = F.substring(
        "ids",
        ((start - doc_start) * ID_BYTES + 1).cast("int"),
        ((end - start) * ID_BYTES).cast("int"),
    )
    return offsets_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
    )


def _unpack_token_ids(ids: pa.Array) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(ids)
    return {
        "ids": pa.ListArray.from_arrays(
            (offsets // ID_BYTES).astype(np.int32), data.view("<i4")
        )
    }


def assemble_sequences(
    segments: DataFrame, sequence_length: int, padding_id: int
) -> DataFrame:
    """Return one training row per ``sequence_id`` with ``input_ids``, ``n_tokens`` (before padding) and ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    unpacked = with_arrow_columns(
        segments, ["ids"], _unpack_token_ids, "ids array<int>"
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = unpacked.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.flatten("pieces.ids"), F.array_repeat(F.lit(padding_id), pad_length)
        ).alias("input_ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
