"""From raw documents to packed training sequences: keep known languages, drop copies, mix sources and pack.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
return rows from their input with the schema unchanged, regardless of column names. Empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import queries
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.language_id import fit_languages, identify_languages, is_recognised
from tieout.llm.mixing import assign_cyclic_weights, mix_documents
from tieout.llm.packing import pack_documents
from tieout.llm.simhash import find_near_duplicates
from tieout.llm.survivors import filter_kept_documents
from tieout.llm.tokenizer import get_tokenizer_path
from tieout.session import build_session
from tieout.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or are not confidently identified as a known language.

    The language model is trained on all labelled documents in ``sf_dir``. The filter depends only on the text, so
    duplicate rows and rows with nulls in other columns are retained.
    """
    nested_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = identify_languages(
        nested_df, fit_languages(queries.read_table(spark, sf_dir, "documents"))
    )
    return predictions_df.where(is_recognised(MIN_LANGUAGE_SCORE)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID (nulls last). Null and empty texts compare equal."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep="largest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts with no words form one cluster."""
    return filter_kept_documents(
        docs,
        find_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Upsampled rows keep their ID."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX_CONFIG
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row and return the sequence segments with their token IDs. Null text yields only the separator."""
    segments_df = pack_documents(
        docs,
        get_tokenizer_path(queries.TOKENIZER),
        queries.SEQUENCE_LENGTH,
        queries.SEPARATOR_ID,
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
