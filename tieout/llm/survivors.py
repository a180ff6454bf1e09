"""Filter documents using the results of a deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64("text")


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, with all their columns, deduplicated on id and text."""
    join_keys = ["doc_id", "text_key"]
    # Replace null ids with a sentinel so that the join and the window share one shuffle.
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id")
    keyed_docs = docs.select(
        doc_id, text_key().alias("text_key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    unique_docs = keyed_docs.withColumn("place", row_number).where("place = 1")
    return unique_docs.join(
        dedup_results.where("kept").select(doc_id, "text_key"), join_keys, "left_semi"
    ).select("row.*")
