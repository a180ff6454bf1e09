"""Integration tests that run the operators on the sample tables with production settings."""

from functools import cache
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, get_sample_dir
from tieout.llm import queries

COLUMNS = {
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.near_copies: "doc_id bigint, fingerprint string, component_id bigint",
    queries.packed_pieces: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint"
    ),
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.similar_vectors: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
}


@cache
def sample_table(scale, name):
    return pq.read_table(Path(get_sample_dir(scale)) / f"{name}.parquet").to_pandas()


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_output_has_expected_schema_all_ids_and_no_nulls(spark, query):
    result_df = query(spark, get_sample_dir("sf0.001"))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(COLUMNS[query])
    result_pdf = result_df.toArrow().to_pandas()
    id_col = result_df.columns[0]
    assert set(result_pdf[id_col]) == set(
        sample_table("sf0.001", "embeddings" if id_col == "vec_id" else "documents")[
            id_col
        ]
    )
    assert result_pdf.notna().all(axis=None)


def test_exact_dedup_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register("documents", sample_table("sf0.01", "documents"))
        expected = pa.table(connection.sql(queries.EXACT_COPIES_SQL))
    assert_same_table(queries.exact_copies(spark, get_sample_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_predicts_held_out_labels(spark, query, label, least_recall):
    predictions_pdf = (
        query(spark, get_sample_dir("sf0.1")).where("held_out").toArrow().to_pandas()
    )
    positive_rate = (
        predictions_pdf.merge(sample_table("sf0.1", "labels"))
        .groupby(label)["predicted"]
        .mean()
    )
    assert positive_rate[0] <= 0.01 and positive_rate[1] >= least_recall


def test_predicts_held_out_languages(spark):
    predictions_pdf = (
        queries.document_languages(spark, get_sample_dir("sf0.01"))
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    joined_pdf = predictions_pdf.merge(sample_table("sf0.01", "documents"))
    assert (joined_pdf["lang"] == joined_pdf["lang_pred"]).mean() >= 0.99


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.toxicity_scores, 2, 4),
        (queries.quality_scores, 0, 5),
        (queries.document_languages, 1, 3),
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, tmp_path, query, fold, folds):
    def is_held_out(pdf):
        return pdf["doc_id"].map(
            lambda doc_id: crc32(str(doc_id).encode()) % folds == fold
        )

    docs, labels = (
        sample_table("sf0.01", name).copy() for name in ("documents", "labels")
    )
    docs.loc[is_held_out(docs), "lang"] = "changed"
    labels.loc[is_held_out(labels), ["quality", "toxic"]] ^= 1
    docs.assign(source="changed").to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    result_df = query(spark, str(tmp_path))
    assert_same_table(result_df, query(spark, get_sample_dir("sf0.01")))
    assert {row.doc_id for row in result_df.where("held_out").collect()} == set(
        docs["doc_id"][is_held_out(docs)]
    )
