"""Tests for the corpus pipeline, both per stage and end to end."""

import random
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    create_edge_case_df,
    generate_text,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_EDGE_CASE_IDS = {
    "language_id": {5, 99, 100, 101, None},
    "exact_dedup": {*range(1, 10), 99, 100, 101, None},
    "simhash_near_dedup": {0, *range(4, 10), 99, 100, 101, None},
    "source_mixing": {*range(10), 99, 100, 101, None},
    "packing": {*range(10), 99, 100, 101, None},
}


def make_pipeline_rows():
    """Return 60 clean documents, one with no letters, a duplicate of the first and a near-duplicate of the second."""
    rng = random.Random(28)
    rows = [
        (n, generate_text(rng, 900, lang), lang, f"source {n % 2}")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    injected_texts = ["404 - 500", rows[0][1].upper(), rows[1][1] + " more"]
    return rows + [
        (60 + i, text, None, "source 0") for i, text in enumerate(injected_texts)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, make_pipeline_rows()).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [("language_id", {60}), ("exact_dedup", {0}), ("simhash_near_dedup", {61, 62})],
)
def test_filter_stage_drops_only_expected_rows(spark, folder, stage, dropped):
    filtered_df = STAGES[stage](
        spark, create_documents_df(spark, make_pipeline_rows()), folder
    )
    assert collect_sorted_rows(filtered_df) == [
        row for row in make_pipeline_rows() if row[0] not in dropped
    ]


def test_learns_rare_language_present_only_in_held_out_fold(spark, tmp_path):
    rng = random.Random(29)
    held_out_ids = [
        doc_id for doc_id in range(30) if crc32(str(doc_id).encode()) % 3 == 1
    ][:2]
    # The Russian text is synthetic test data.
    rare_sample = ("это обычный текст о погоде " * 5, "rare")
    rows = [
        (
            n,
            *(rare_sample if n in held_out_ids else (generate_text(rng, 50), "north")),
            "web",
        )
        for n in range(30)
    ]
    docs = create_documents_df(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(STAGES["language_id"](spark, docs, str(tmp_path))) == rows
    )


def test_each_stage_consumes_previous_stage_output(spark, folder):
    segments = corpus_pipeline.run(spark, folder).collect()
    repeat_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert set(repeat_counts) <= {*range(1, 60), 61} and len(repeat_counts) >= 58
    assert (
        all(repeat_counts[doc_id] == 2 for doc_id in [*range(2, 60, 2), 61])
        and sum(repeat_counts.values()) == 90
    )
    assert sum(segment.length for segment in segments) == max(
        s.sequence_id * 1024 + s.offset + s.length for s in segments
    )


@pytest.mark.parametrize("stage", STAGES)
def test_handles_edge_cases_and_empty_input(spark, folder, stage):
    docs = create_edge_case_df(spark)
    result_df = STAGES[stage](spark, docs, folder)
    # Short Latin-script texts in no known language may pass or fail the filter. Other scripts must be rejected.
    ambiguous_ids = {6, 8, 9} if stage == "language_id" else set()
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    } - ambiguous_ids == EXPECTED_EDGE_CASE_IDS[stage]
    assert stage == "packing" or result_df.dtypes == docs.dtypes
    assert STAGES[stage](spark, docs.limit(0), folder).collect() == []
