"""Document quality classifier using histogram gradient-boosted trees over full-text statistics.

Executors compute the statistics, and the trees are trained on a bounded sample. The model, a few kilobytes of
arrays, is sent back to the executors, which score every document in one pass without a shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieout.llm.arrays import flatten_bytes, owners, find_runs
from tieout.llm.batches import BATCH_BYTES, batch_by_bytes, with_arrow_columns
from tieout.llm.boosting import BoostingParams, Forest, fit_forest
from tieout.llm.training import collect_examples, sample_labelled_documents
from tieout.llm.words import TokenBatch, tokenize_words

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@[\\]^_`{|}~/",
}


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    counts = np.zeros(len(texts) * 256, np.int64)
    for start in range(0, len(data), BATCH_BYTES):
        bins = (
            owners(offsets, start, start + BATCH_BYTES) * 256
            + data[start : start + BATCH_BYTES]
        )
        counts += np.bincount(bins, minlength=len(counts))
    counts, sizes = counts.reshape(-1, 256), np.diff(offsets).clip(min=1)
    frequencies = counts / sizes[:, None]
    return {
        "bytes": np.diff(offsets),
        "byte_entropy": -(
            frequencies
            * np.log2(frequencies, where=counts > 0, out=np.zeros_like(frequencies))
        ).sum(axis=1),
        **{
            f"{name}_share": counts[:, list(byte_values)].sum(axis=1) / sizes
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _compute_item_statistics(
    name: str, items: TokenBatch, num_texts: int, properties: dict[str, pa.Array]
) -> dict[str, np.ndarray]:
    """Compute each text's item (word or line) count, repetition ratios and the mean of each item property."""
    counts = np.bincount(items.owners, minlength=num_texts)

    def mean_per_text(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, num_texts) / counts.clip(min=1)

    # The text index is the most significant part of the key, so sorted keys stay aligned with items.owners.
    keys = items.owners * len(items.distinct) + items.codes
    starts, run_lengths = find_runs(np.sort(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, items.owners[starts], run_lengths)
    bigram_indices = np.flatnonzero(items.owners[1:] == items.owners[:-1])
    bigram_starts, bigram_counts = find_runs(
        np.sort(
            keys[bigram_indices] * len(items.distinct) + items.codes[bigram_indices + 1]
        )
    )
    means = {
        feature: mean_per_text(
            items.owners, values.cast(pa.float64()).to_numpy()[items.codes]
        )
        for feature, values in properties.items()
    }
    return means | {
        f"{name}s": counts,
        f"distinct_{name}_share": mean_per_text(items.owners[starts]),
        f"top_{name}_share": max_counts / counts.clip(min=1),
        f"repeated_{name}_pair_share": mean_per_text(
            items.owners[bigram_indices[bigram_starts]], bigram_counts - 1
        ),
    }


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics with one value per text. No word lists are used, so they are language-agnostic."""
    words = tokenize_words(texts)
    lines = TokenBatch.of(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.distinct)
    word_properties = {
        "mean_word_length": word_lengths,
        "short_word_share": pc.less_equal(word_lengths, 3),
        "long_word_share": pc.greater(word_lengths, 20),
        "alphabetic_word_share": pc.utf8_is_alpha(pc.ascii_rtrim(words.distinct, ".,")),
        "shouted_word_share": pc.utf8_is_upper(words.distinct),
        "capitalised_word_share": pc.utf8_is_title(words.distinct),
    }
    line_properties = {
        "mean_line_length": pc.binary_length(lines.distinct),
        "finished_line_share": pc.match_substring_regex(lines.distinct, r"[.?!\"]\s*$"),
    }
    return (
        _compute_byte_statistics(texts)
        | _compute_item_statistics("word", words, len(texts), word_properties)
        | _compute_item_statistics("line", lines, len(texts), line_properties)
    )


STATISTIC_NAMES = list(compute_document_statistics(pa.array([""])))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    matrices = (
        np.column_stack(list(compute_document_statistics(batch).values()))
        for batch in batch_by_bytes(texts)
    )
    return np.vstack([np.empty((0, len(STATISTIC_NAMES))), *matrices])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Append one column for each of ``STATISTIC_NAMES``. All are 0 for a null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    return with_arrow_columns(
        docs,
        ["text"],
        lambda texts: dict(zip(STATISTIC_NAMES, _build_feature_matrix(texts).T)),
        schema,
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = 25_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train the quality classifier on at most ``max_documents_per_class`` documents from each class.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality); rows with a null in either are ignored. With no
    labels every score is 0.5, and with only one class all scores are equal.
    """
    sample = sample_labelled_documents(
        docs, labels, max_documents_per_class, params.seed
    )
    examples = collect_examples(with_statistics(sample), STATISTIC_NAMES)
    features = np.column_stack([examples[name].to_numpy() for name in STATISTIC_NAMES])
    return fit_forest(
        features, examples["label"].to_numpy(), examples["weight"].to_numpy(), params
    )


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Append ``score``, the probability that the full ``text`` is high quality.

    A null text is scored as an empty one, whose statistics are all 0. Rows are scored independently, so duplicate
    rows and null ids are preserved. An existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": forest.probabilities(_build_feature_matrix(texts))}

    return with_arrow_columns(docs, ["text"], score_batch, "score double")
