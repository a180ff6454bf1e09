"""Queries that run each operator with its production settings on the tables in a data directory.

The directory holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality, toxic)
and ``embeddings.parquet`` (vec_id, embedding). A query expressible in SQL is followed by its DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.embedding_dedup import find_similar_vectors
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.language_id import LanguageModel, fit_languages, identify_languages
from tieout.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from tieout.llm.packing import pack_documents
from tieout.llm.quality import fit_quality, score_quality
from tieout.llm.simhash import find_near_duplicates
from tieout.llm.suffix_dedup import remove_repeated_passages
from tieout.llm.token_counts import count_tokens
from tieout.llm.tokenizer import get_tokenizer_path
from tieout.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(share=1.5, max_epochs=2.0)
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PASSAGE_BYTES = 50
MIN_COSINE = 0.9
POSITIVE_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= POSITIVE_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model, keep=["doc_id"], likelihoods=False), held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    forest = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, forest), held_out)


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model, holding out a third of the documents for evaluation."""
    return fit_languages(
        read_table(spark, data_dir, "documents").where(~_in_fold(1, 3))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, language_model(spark, data_dir), keep=["doc_id"]
    )
    return predictions.select("doc_id", _in_fold(1, 3), "lang_pred", "score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("text_key")


EXACT_COPIES_SQL = """
with normalised as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as content
    from documents
)
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
    doc_id = max(doc_id) over copies as kept, sha256(content) as text_sha256
from normalised
window copies as (partition by content)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    segments = pack_documents(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_LENGTH, SEPARATOR_ID
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"), MIN_COSINE)
