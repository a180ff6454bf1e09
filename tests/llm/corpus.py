"""Small test corpora and helpers. All text, including the insults, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "st", "wh", "ly"],
    "south": ["ci", "ón", "que", "ñ", "ado", "ll", "es", "ra"],
    "east": ["sch", "ung", "ä", "ein", "tz", "pf", "en", "ß"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "12345 !!!",
    "one",
    "ÀB Çd Ef gh \u0085 İ",
    "確認してください。\n日本語の文章",
    "\U0001f600 smile\x00null",
    "it's  they're\n\n  'll <|endoftext|> a<|endoftext|>  b.  ",
]

# Column names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = """score n_tokens n_bytes content head order row place text_key fingerprint component_id kept keep_id
    size draw repeats target members weight label rank part ids start length offset bucket lang_pred unit node
    _row _large _other a.b `tick""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from an ID-to-text mapping or ``(doc_id, text, lang, source)`` tuples, padded with nulls."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    rows = rows.items() if isinstance(rows, Mapping) else rows
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_rows() -> list[tuple]:
    """Odd texts, a very long one, a repeated row, two texts under one id, and nulls in every column."""
    rng = random.Random(0)
    duplicate_row = (100, generate_text(rng, 30), "north", "web")
    return [
        *[(doc_id, text, None, "books") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        (99, generate_text(rng, 400_000), "north", None),
        duplicate_row,
        duplicate_row,
        *[
            (doc_id, generate_text(rng, 40), "north", "web")
            for doc_id in (101, 101, None, None)
        ],
    ]


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


# Simulate large-scale execution on small inputs: tiny Arrow batches, no partition coalescing, no auto-broadcast joins.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
