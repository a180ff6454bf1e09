"""Language identification using prediction by partial matching (Cleary and Witten, 1984; Moffat's method C, 1990).

Each language has a variable-order tree of byte contexts. A byte is encoded in the longest context seen for that
language. If it never followed that context, the model encodes an escape and backs off to the next shorter context,
excluding the bytes seen in the longer one; below the empty context the remaining bytes are equally likely. The
statistics are static, so a text's exact code length is a sum of table lookups. The prediction is the language with
the shortest code.

Spark aggregates counts over all labelled texts. A *gram* is a context plus the next byte, packed into one integer:
a leading 1 followed by the bytes. Dropping the lowest byte gives the context, so a sorted array of grams represents
a tree. Dropping the oldest byte gives the *backoff gram*.

Frequent grams are broadcast with their costs in the full tree, while rare grams stay in a DataFrame. A gram's cost
is that of its backoff gram, plus its context's escape cost, plus a correction if it was seen for the language. Each
task therefore scores the longest frequent suffix of each gram, and a join adds the missing escapes and corrections.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    pack_prefix_keys,
    find_sorted,
    flatten_bytes,
    sizes_to_offsets,
    find_runs,
)
from tieout.llm.batches import (
    BATCH_BYTES,
    Batches,
    batch_by_bytes,
    map_batches,
    with_arrow_columns,
)
from tieout.llm.words import letters_only
from tieout.storage.scratch import materialize

UNDETERMINED = "und"

# The leading 1 of a packed gram, indexed by the gram's length in bytes.
_GRAM_LENGTH_MARKERS = 256 ** np.arange(8)

# The zero-length gram, which represents the empty context.
_ROOT_GRAM = 1

_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


def _backoff_grams(grams: np.ndarray) -> np.ndarray:
    """Drop the oldest byte of each gram."""
    marker = _GRAM_LENGTH_MARKERS[
        np.searchsorted(_GRAM_LENGTH_MARKERS, grams, "right") - 2
    ]
    return grams & (marker - 1) | marker


def _backoff_gram_column(name: str) -> Column:
    """Column equivalent of ``_backoff_grams``. The result is null for the root."""
    gram = F.col(name)
    markers = _GRAM_LENGTH_MARKERS[::-1].tolist()
    return F.coalesce(
        *[
            F.when(gram >= marker, gram % backoff_marker + backoff_marker)
            for marker, backoff_marker in zip(markers, markers[1:])
        ]
    )


def _iter_longest_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the gram ending at each byte and the offsets of the text boundaries, in bounded chunks."""
    data, offsets = flatten_bytes(letters_only(texts))
    trailing_bytes = pack_prefix_keys(np.concatenate([np.zeros(7, np.uint8), data]))[
        : len(data)
    ]
    for start in range(0, len(data), BATCH_BYTES):
        grams = (
            trailing_bytes[start : start + BATCH_BYTES].astype(np.int64)
            & (_GRAM_LENGTH_MARKERS[order + 1] - 1)
            | _GRAM_LENGTH_MARKERS[order + 1]
        )
        # A text's first bytes have shorter contexts.
        for position, marker in enumerate(_GRAM_LENGTH_MARKERS[1 : order + 1]):
            indices = offsets[:-1][np.diff(offsets) > position] + position - start
            indices = indices[(indices >= 0) & (indices < len(grams))]
            grams[indices] = grams[indices] & (marker - 1) | marker
        yield grams, (offsets - start).clip(0, len(grams))


def _unique_with_inverse(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct grams and each input gram's index into them."""
    encoded = pa.array(grams).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.take(encoded.indices.to_numpy())


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class ContextTree:
    """One language's sorted grams and contexts, with the cost in bits of each gram and each escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from sorted grams, which must include each gram's backoff gram."""
        starts, distinct_counts = find_runs(grams >> 8)
        contexts = grams[starts] >> 8
        totals = np.add.reduceat(counts, starts) + distinct_counts
        # Exclusion scales all probabilities after an escape by the same factor, so fold it into the escape cost.
        excluded_counts = np.add.reduceat(
            counts[find_sorted(grams, _backoff_grams(grams))], starts
        )[1:]
        backoff_totals = totals[find_sorted(contexts, _backoff_grams(contexts[1:]))]
        exclusion_factors = np.concatenate(
            [[max(256 - distinct_counts[0], 1)], 1 - excluded_counts / backoff_totals]
        )
        gram_bits = np.log2(np.repeat(totals, distinct_counts) / counts)
        return cls(
            grams,
            gram_bits,
            contexts,
            np.log2(totals / distinct_counts * exclusion_factors),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(pending):
            gram_idx = find_sorted(self.grams, grams)
            bits[pending[gram_idx >= 0]] += self.gram_bits[gram_idx[gram_idx >= 0]]
            pending = pending[gram_idx < 0]
            grams = grams[gram_idx < 0]
            context_idx = find_sorted(self.contexts, grams >> 8)
            bits[pending[context_idx >= 0]] += self.escape_bits[
                context_idx[context_idx >= 0]
            ]
            pending = pending[grams >= _GRAM_LENGTH_MARKERS[2]]
            grams = _backoff_grams(grams[grams >= _GRAM_LENGTH_MARKERS[2]])
        return bits


@dataclass(frozen=True)
class FrequentGrams:
    """The broadcast part of the context trees.

    ``grams`` is sorted and includes the root and each gram's context and backoff gram. Each tree holds all of its
    language's entries for these grams. ``grams`` is None if the trees are complete.
    """

    order: int
    trees: dict[str, ContextTree]
    grams: np.ndarray | None = None

    def _split(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each gram's longest frequent suffix and a zero-padded row of lookup keys for its remaining cost."""
        suffixes = grams.copy()
        keys = np.zeros((len(grams), 2 * (self.order + 1)), np.int64)
        rare_idx = np.arange(0 if self.grams is None else len(grams))
        for step in range(self.order + 1):
            if len(rare_idx):
                rare_idx = rare_idx[find_sorted(self.grams, suffixes[rare_idx]) < 0]
                keys[rare_idx, 2 * step], keys[rare_idx, 2 * step + 1] = suffixes[
                    rare_idx
                ], -(suffixes[rare_idx] >> 8)
                suffixes[rare_idx] = _backoff_grams(suffixes[rare_idx])
        return suffixes, keys

    def _code_grams(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the partial code lengths, shaped (languages, grams), and the keys that still need a lookup."""
        suffixes, keys = self._split(grams)
        bits = np.zeros((len(self.trees), len(grams)))
        has_suffix = suffixes != _ROOT_GRAM
        escape_rows, escape_cols = np.nonzero(keys < 0)
        if len(escape_rows):
            is_frequent = find_sorted(self.grams, -keys[escape_rows, escape_cols]) >= 0
            escape_rows = escape_rows[is_frequent]
            escape_cols = escape_cols[is_frequent]
        contexts, keys[escape_rows, escape_cols] = -keys[escape_rows, escape_cols], 0
        for lang_bits, tree in zip(bits, self.trees.values()):
            lang_bits[has_suffix] = tree.code_lengths(suffixes[has_suffix])
            context_idx = find_sorted(tree.contexts, contexts)
            np.add.at(
                lang_bits,
                escape_rows[context_idx >= 0],
                tree.escape_bits[context_idx[context_idx >= 0]],
            )
        return bits, keys

    def code(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the partial code lengths, shaped (texts, languages), and each text's ``(key, n)`` pairs to look up."""
        bits = np.zeros((len(texts), len(self.trees)))
        missing = [np.zeros((3, 0), np.int64)]
        for grams, offsets in _iter_longest_grams(texts, self.order):
            (distinct, inverse), nonempty_idx = _unique_with_inverse(
                grams
            ), np.flatnonzero(np.diff(offsets))
            gram_bits, keys = self._code_grams(distinct)
            for lang_idx, lang_bits in enumerate(gram_bits):
                bits[nonempty_idx, lang_idx] += np.add.reduceat(
                    lang_bits.take(inverse), offsets[nonempty_idx]
                )
            rare_idx = np.flatnonzero((keys[:, 0] != 0).take(inverse))
            pairs = (np.searchsorted(offsets, rare_idx, "right") - 1) * len(
                distinct
            ) + inverse[rare_idx]
            pairs, counts = np.unique(pairs, return_counts=True)
            text_idx, gram_idx = np.divmod(pairs, len(distinct))
            pair_idx, key_idx = np.nonzero((keys != 0)[gram_idx])
            missing.append(
                np.stack(
                    [
                        text_idx[pair_idx],
                        keys[gram_idx[pair_idx], key_idx],
                        counts[pair_idx],
                    ]
                )
            )
        text_idx, missing_keys, counts = np.hstack(missing)
        offsets = pa.array(
            sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))), pa.int32()
        )
        return bits, pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([missing_keys, counts], ["key", "n"])
        )

    def partial_codes(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        bits, missing = zip(*map(self.code, batch_by_bytes(texts)))
        offsets = pa.array(np.arange(len(texts) + 1) * len(self.trees), pa.int32())
        return {
            "known": _has_letter(texts),
            "bits": pa.ListArray.from_arrays(offsets, np.vstack(bits).ravel()),
            "missing": pa.concat_arrays(missing),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, split into broadcast frequent grams and an optional lookup table of rare grams.

    ``rare`` holds the ``bits`` that each ``key`` adds in the tree at index ``language``. A gram's correction is
    keyed by the gram, and a context's escape by the negated context.
    """

    frequent: FrequentGrams
    rare: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code lengths in bits, shaped (texts, languages)."""
        bits, missing = self.frequent.code(texts)
        if self.rare is not None:
            missing_df = self.rare.sparkSession.createDataFrame(
                pa.table({"id": np.arange(len(texts)), "missing": missing})
            )
            for text_idx, rare_bits in self.rare_bits(missing_df).collect():
                bits[text_idx] += rare_bits
        return bits

    def rare_bits(self, missing_df: DataFrame) -> DataFrame:
        """Sum the bits of each ``id``'s ``missing`` keys per language. Ids with no matching key are omitted."""
        languages = range(len(self.frequent.trees))
        sums = [
            F.sum(
                F.when(F.col("language") == lang_idx, F.expr("n * bits")).otherwise(0.0)
            )
            for lang_idx in languages
        ]
        matched_df = missing_df.select("id", F.inline("missing")).join(self.rare, "key")
        return matched_df.groupBy("id").agg(F.array(*sums).alias("rare_bits"))


def _build_predictions(
    languages: list[str], known: np.ndarray, bits: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    best_idx = np.full(len(bits), len(languages))
    score = np.zeros(len(bits))
    min_bits = np.zeros(len(bits))
    if (known := known & bool(languages)).any():
        bits = bits[known]
        best_idx[known], min_bits[known] = bits.argmin(axis=1), bits.min(axis=1)
        score[known] = 1 / np.exp2(min_bits[known, None] - bits).sum(axis=1)
    labels = pa.array([*languages, UNDETERMINED])
    return {
        "lang_pred": labels.take(best_idx),
        "score": score,
        "code_bits": pa.array(min_bits, mask=~known),
    }


def _predict_from_texts(
    full_model: FrequentGrams, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    bits = np.vstack([full_model.code(batch)[0] for batch in batch_by_bytes(texts)])
    return _build_predictions([*full_model.trees], _has_letter(texts), bits)


def _predict_from_code_lengths(
    languages: list[str], known: pa.Array, bits: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    bits = bits.flatten().to_numpy().reshape(-1, len(languages))
    return _build_predictions(languages, known.to_numpy(zero_copy_only=False), bits)


def _count_longest_grams(order: int, batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in batch_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for grams, _ in _iter_longest_grams(texts, order):
                    distinct, counts = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )


def _compute_costs(counts: DataFrame) -> DataFrame:
    """Compute each key's ``cost`` in its tree and the ``bits`` it adds to a code; a distributed ``ContextTree.of``.

    Within a language, a context has at most 256 grams and at most 256 grams share a backoff gram, so there is no skew.
    """
    backoff_counts = counts.selectExpr("lang", "gram as shorter", "n as shorter_n")
    contexts = materialize(
        counts.withColumn("shorter", _backoff_gram_column("gram"))
        .join(backoff_counts, ["lang", "shorter"], "left")
        .groupBy("lang", F.shiftright("gram", 8).alias("context"))
        .agg(
            F.expr("sum(n) + count(*) as total"),
            F.expr("sum(shorter_n) as ruled_out"),
            F.expr("collect_list(struct(gram, n, shorter_n)) as grams"),
        )
    )
    exclusion_factor_sql = f"if(context = {_ROOT_GRAM}, greatest(256 - size(grams), 1), 1 - ruled_out / shorter_total)"
    escape_sql = "struct(-context as key, total - size(grams) as n, escape_bits as cost, escape_bits as bits)"
    gram_sql = """struct(
        g.gram as key, g.n as n, log2(total / g.n) as cost,
        log2(total / g.n) - escape_bits - coalesce(log2(shorter_total / g.shorter_n), 0) as bits)"""
    return (
        contexts.withColumn("shorter", _backoff_gram_column("context"))
        .join(
            contexts.selectExpr("lang", "context as shorter", "total as shorter_total"),
            ["lang", "shorter"],
            "left",
        )
        .withColumn(
            "escape_bits", F.expr(f"log2(total / size(grams) * {exclusion_factor_sql})")
        )
        .selectExpr(
            "lang",
            f"inline(concat(array({escape_sql}), transform(grams, g -> {gram_sql})))",
        )
    )


def _split_by_language(table: pa.Table) -> dict[str, pa.Table]:
    table = table.sort_by("gram")
    return {
        name: table.filter(pc.field("lang") == name)
        for name in sorted(table["lang"].unique().to_pylist())
    }


def _build_broadcast_model(counts: DataFrame, order: int) -> LanguageModel:
    tables = _split_by_language(counts.toArrow())
    trees = {
        name: ContextTree.of(table["gram"].to_numpy(), table["n"].to_numpy())
        for name, table in tables.items()
    }
    return LanguageModel(FrequentGrams(order, trees))


def _build_split_model(counts: DataFrame, order: int, max_grams: int) -> LanguageModel:
    """Select the most frequent grams across languages for broadcast, in whole frequency bands. The rest stay distributed."""
    # A gram is never more frequent than its context or its backoff gram, so those are in the same or a higher band.
    occurrences = F.sum(F.when(F.col("key") >= -_ROOT_GRAM, F.col("n"))).over(
        Window.partitionBy("gram")
    )
    costs = materialize(
        _compute_costs(counts)
        .withColumn("gram", F.abs("key"))
        .withColumn("band", F.floor(8 * F.log2(occurrences)))
        .drop("n")
    )
    cumulative_grams, max_rare_band = 0, 0
    for max_rare_band, band_size in sorted(
        costs.where("key > 0").groupBy("band").count().collect(), reverse=True
    ):
        if (cumulative_grams := cumulative_grams + band_size) > max_grams:
            break
    is_frequent = (F.col("band") > max_rare_band) | (F.col("gram") == _ROOT_GRAM)
    table = (
        costs.where(is_frequent)
        .selectExpr("lang", "gram", "key < 0 as is_escape", "cost")
        .toArrow()
    )
    trees = {}
    for name, lang_table in _split_by_language(table).items():
        parts = lang_table.filter(~pc.field("is_escape")), lang_table.filter(
            pc.field("is_escape")
        )
        trees[name] = ContextTree(
            *[part[column].to_numpy() for part in parts for column in ("gram", "cost")]
        )
    lang_idx = F.array_position(F.lit([*trees]), F.col("lang")) - 1
    rare_df = costs.where(~is_frequent).select(
        "key", lang_idx.alias("language"), "bits"
    )
    return LanguageModel(
        FrequentGrams(order, trees, np.unique(table["gram"].to_numpy())), rare_df
    )


def fit_languages(
    docs: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on the full ``text`` of every row with a non-null ``lang``.

    Texts are lower-cased, and each run of non-letters is replaced with one space. No grams are pruned. At most
    ``max_grams`` are broadcast and the rest are looked up with a join, so this setting trades memory for time and
    does not affect results beyond rounding.
    """
    if not 0 <= order < len(_GRAM_LENGTH_MARKERS) - 1:
        raise ValueError(f"order must be from 0 to {len(_GRAM_LENGTH_MARKERS) - 2}.")
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        "lang is not null"
    )
    markers = F.array(
        *[
            F.lit(marker).cast("bigint")
            for marker in _GRAM_LENGTH_MARKERS[1 : order + 2].tolist()
        ]
    )
    counts = materialize(
        map_batches(
            labelled_df,
            partial(_count_longest_grams, order),
            "lang string, gram bigint, n bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("lead", F.explode(markers))
        .where("gram >= lead")
        .groupBy("lang", F.expr("gram % lead + lead as gram"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        _build_broadcast_model(counts, order)
        if counts.count() <= max_grams
        else _build_split_model(counts, order, max_grams)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the columns in ``keep`` plus ``lang_pred``, ``score`` and ``code_bits``, computed on the full ``text``.

    The score is the posterior probability under a uniform prior over the trained languages. Ties go to the name
    that sorts first. A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    model has no languages. Rows are classified independently, so duplicate rows and null ids are preserved.
    Input columns with the same names as the outputs are replaced. If the model has rare grams, the kept columns
    are materialized and shuffled once, so leave the text out of ``keep`` unless it is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.frequent)
    input_df = docs.select("text", F.struct(*keep).alias("row"))
    if model.rare is None:
        predictions_df = with_arrow_columns(
            input_df,
            ["text"],
            lambda texts: _predict_from_texts(broadcast_model.value, texts),
            _PREDICTION_SCHEMA,
        )
    else:
        schema = "known boolean, bits array<double>, missing array<struct<key: bigint, n: bigint>>"
        partial_df = with_arrow_columns(
            input_df,
            ["text"],
            lambda texts: broadcast_model.value.partial_codes(texts),
            schema,
        )
        partial_df = materialize(
            partial_df.drop("text").withColumn("id", F.monotonically_increasing_id())
        )
        total_bits = F.coalesce(
            F.zip_with("bits", "rare_bits", lambda frequent, rare: frequent + rare),
            "bits",
        )
        scored_df = (
            partial_df.drop("missing")
            .join(model.rare_bits(partial_df), "id", "left")
            .withColumn("bits", total_bits)
        )
        predictions_df = with_arrow_columns(
            scored_df,
            ["known", "bits"],
            partial(_predict_from_code_lengths, [*model.frequent.trees]),
            _PREDICTION_SCHEMA,
        )
    prediction_cols = ["lang_pred", "score", "code_bits"]
    columns = {
        name: F.col("row")[name] for name in input_df.schema["row"].dataType.names
    }
    columns |= {name: F.col(name) for name in prediction_cols}
    return predictions_df.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def is_recognised(min_score: float) -> Column:
    """Return a predicate for ``identify_languages`` rows that confidently match a trained language; false for ``und``.

    The score only ranks the trained languages, so it can be high for text in an unseen language. Such text is
    detected by its escapes, which make even its shortest code longer than the raw bytes.
    """
    is_compressed = F.coalesce(
        F.col("code_bits") / 8 < F.octet_length("text"), F.lit(False)
    )
    return is_compressed & (F.col("score") >= min_score)
