"""Sort-based exact deduplication.

Rows are range-partitioned on sampled boundaries, Spark's external sort makes equal normalised texts adjacent, and
each text is compared in full with the previous one. The partition key is short: a content prefix, then a hash
that spreads texts with the same prefix, then the id, so that even a large duplicate group is split across many
tasks. The hash is only a sort key; it is never used to test equality.

Each task processes one batch of sorted rows at a time. Runs at a batch boundary may continue in another batch, so
each of these open runs emits one copy of its text, and a small second stage merges them.
"""

from __future__ import annotations

import hashlib
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import Batches, map_batches, with_arrow_columns
from tieout.llm.survivors import text_key
from tieout.operators.joins import lookup
from tieout.storage.scratch import materialize

_SORT_PREFIX_BYTES = 16

_RUNS_SCHEMA = """doc_id bigint, text_key bigint, keep_id bigint, group_size bigint, text_sha256 string,
    leads boolean, open_run bigint, content binary"""


def _normalise(texts: pa.Array) -> dict[str, pa.Array]:
    return {"content": pc.ascii_lower(texts.fill_null("")).cast(pa.binary())}


def _find_duplicate_runs(batches: Batches) -> Batches:
    """Annotate each row with the first id and the size of its run of equal texts within the batch."""
    row_offset = 0
    for batch in filter(len, batches):
        content, hashes = batch["content"].cast(pa.binary()), batch["order"].to_numpy()
        is_run_start = np.concatenate(
            [
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            ]
        )
        starts, run_ids = np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
        is_open = (hashes == hashes[0]) | (hashes == hashes[-1])
        digests = pa.array(
            [
                hashlib.sha256(content[start].as_buffer()).hexdigest()
                for start in starts.tolist()
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "keep_id": batch["doc_id"].take(starts[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "text_sha256": digests.take(run_ids),
                "leads": is_run_start,
                "open_run": pa.array(row_offset + starts[run_ids], mask=~is_open),
                "content": content.take(
                    pa.array(np.arange(len(batch)), mask=~(is_open & is_run_start))
                ),
            }
        )
        row_offset += len(batch)


def find_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key`` for each row.

    Texts of any length are compared byte for byte after ASCII lower-casing, and the digest covers these normalised
    bytes. Each duplicate group keeps the row with the smallest or largest id. Use
    ``survivors.filter_kept_documents`` to turn the result into the deduplicated documents.

    Null and empty texts form one group. Identical rows each count towards the group size, and at most one of them
    is kept. A null ``doc_id`` is kept only if no row in its group has an id. Other columns are ignored.
    """
    id_order, keep_agg = {
        "smallest": (F.asc_nulls_last, F.min),
        "largest": (F.desc_nulls_last, F.max),
    }[keep]
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
    )
    keyed_df = with_arrow_columns(texts, ["text"], _normalise, "content binary").drop(
        "text"
    )
    keyed_df = keyed_df.withColumns(
        {
            "head": F.substring("content", 1, _SORT_PREFIX_BYTES),
            "order": F.xxhash64("content"),
        }
    )
    sorted_df = keyed_df.repartitionByRange(
        "head", "order", id_order("doc_id")
    ).sortWithinPartitions("head", "order", "content", id_order("doc_id"))
    runs = materialize(
        map_batches(sorted_df, _find_duplicate_runs, _RUNS_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )

    open_runs = runs.where("content is not null")
    groups = open_runs.groupBy("content").agg(
        keep_agg("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    merged_runs = lookup(
        open_runs.select("part", "open_run", "content"), groups, ["content"]
    ).drop("content")
    open_rows = runs.where("open_run is not null").drop("keep_id", "group_size")
    result_df = runs.where("open_run is null").unionByName(
        open_rows.join(merged_runs, ["part", "open_run"])
    )
    return result_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "leads and doc_id <=> keep_id as kept",
        "text_sha256",
        "text_key",
    )
