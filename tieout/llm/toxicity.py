"""Toxicity scoring with two class-conditional, interpolated Kneser-Ney bigram models.

For class ``c`` and discount ``D``::

    P_c(w | v) = max(count_c(v w) - D, 0) / count_c(v)    + rest_c(v) * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / contexts_c() + rest_c    * P(w)
    P(w)       = max(contexts(w) - D, 0) / contexts()     + rest      / (distinct words + 1)

``contexts`` is the continuation count (the number of distinct preceding words), and each ``rest`` is the backoff
weight (the probability mass left over at that level). The last level is pooled over both classes. An n-gram gets
per-class counts only if it is discriminative (``is_marked``), meaning that its continuation counts show a
significantly and substantially higher rate in toxic texts. All other n-grams back off to the pooled counts and
carry equal weight, so rare ones add no noise, and those from a seldom-toxic language or topic cannot offset an
insult. Duplicate texts add no new contexts, so they cannot make their ordinary words look toxic.

Counts are aggregated in Spark over all labelled texts. Frequent words and bigrams are broadcast with their
full-model probabilities, while rare ones stay in a DataFrame. A text's log-likelihood is a sum of one term per word
and one per discriminative bigram, so each task sums the broadcast terms and a join adds the remainder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tieout.llm.arrays import find_sorted, sizes_to_offsets, find_runs
from tieout.llm.batches import Batches, batch_by_bytes, map_batches, with_arrow_columns
from tieout.llm.training import (
    deduplicate_examples,
    fit_platt_scaling,
    join_labels,
    sample_labelled_documents,
    sigmoid,
)
from tieout.llm.words import letters_only, tokenize_words
from tieout.operators.sizing import get_shuffle_partitions
from tieout.storage.scratch import materialize

_CLASSES = (0, 1)

# Toxic-to-ordinary rate ratios tested when deciding whether an n-gram is discriminative.
_MARKED_RATES = (8, 64)

# Sentinel ``before`` key for unigram terms, which apply regardless of the preceding word.
_ANY_WORD = 0

# Number of trigrams a task buffers before aggregating and emitting them.
_MAX_BUFFERED_TRIGRAMS = 2**20

_PACKED_ARRAY_COLUMNS = ("context", "before", "word", "n")
_SCORE_COLUMNS = ("score", "toxic_log_likelihood", "ordinary_log_likelihood")


def hash_words(words: list[bytes]) -> np.ndarray:
    """Hash words to the 64-bit keys used by the models. The empty word is the text boundary token."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def _hash_bigrams(prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
    return prev_word * np.int64(0x2545F4914F6CDD1D) + word


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word keys, and each token's key index and text index.

    A boundary token ends each text and also starts the next.
    """
    words = tokenize_words(letters_only(texts))
    keys = hash_words(
        [*words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    ends = np.searchsorted(words.owners, np.arange(len(texts)), "right")
    return (
        keys,
        np.insert(words.codes, ends, len(keys) - 1),
        np.insert(words.owners, ends, np.arange(len(texts))),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted keys and lookup tables with one column per class. Each table has an extra last row for unknown keys.

    If any words or bigrams do not fit in these tables, ``rare`` holds the ``log_0`` and ``log_1`` terms that each
    such ``(before, word)`` adds to a text's log-likelihoods. Unless one of them is discriminative, each adds the
    same amount to both classes.
    """

    words: np.ndarray
    word_probability: np.ndarray
    rest_after_word: np.ndarray
    pairs: np.ndarray
    pair_probability: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0
    rare: DataFrame | None = None
    has_rare_pairs: bool = False
    has_rare_marked_words: bool = False

    def for_gaps(self) -> ToxicityModel:
        """Return a model with the same log-likelihood ratios and scores, skipping the ``rare`` join if possible."""
        return (
            self
            if self.has_rare_pairs or self.has_rare_marked_words
            else replace(self, rare=None)
        )

    def probabilities(
        self, keys: np.ndarray, prev_word: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return ``P(word | prev_word)`` per class from the lookup tables. Words are indexes into ``keys``."""
        vocab_idx = find_sorted(self.words, keys)
        backoff = self.rest_after_word[vocab_idx]
        probs = backoff.take(prev_word, axis=0) * self.word_probability[vocab_idx].take(
            word, axis=0
        )
        bigram_idx = np.flatnonzero((backoff < 1).any(axis=1)[prev_word])
        probs[bigram_idx] += self.pair_probability[
            find_sorted(
                self.pairs,
                _hash_bigrams(keys[prev_word[bigram_idx]], keys[word[bigram_idx]]),
            )
        ]
        return probs

    def _missing(
        self, keys: np.ndarray, tokens: np.ndarray, text_idx: np.ndarray
    ) -> pa.Array:
        """Return each text's list of ``(before, word, n)`` entries to look up in the ``rare`` table."""
        vocab_idx = find_sorted(self.words, keys)
        prev_word = np.roll(keys[tokens], 1)
        word = keys[tokens]
        oov_idx = np.flatnonzero((vocab_idx < 0)[tokens])
        may_start_bigram = (
            (vocab_idx < 0) | (self.rest_after_word[vocab_idx] < 1).any(axis=1)
        ) & self.has_rare_pairs
        bigram_idx = np.flatnonzero(np.roll(may_start_bigram[tokens], 1))
        bigram_idx = bigram_idx[
            find_sorted(
                self.pairs, _hash_bigrams(prev_word[bigram_idx], word[bigram_idx])
            )
            < 0
        ]
        token_idx = np.concatenate([oov_idx, bigram_idx])
        prev_word = np.concatenate(
            [np.full(len(oov_idx), _ANY_WORD), prev_word[bigram_idx]]
        )
        lookups = _count_distinct_rows(
            text=text_idx[token_idx], before=prev_word, word=word[token_idx]
        ).sort_by("text")
        offsets = pa.array(
            sizes_to_offsets(
                np.bincount(lookups["text"].to_numpy(), minlength=text_idx[-1] + 1)
            ),
            pa.int32(),
        )
        field_names = ["before", "word", "n"]
        entries = pa.StructArray.from_arrays(
            [lookups[name].to_numpy() for name in field_names], field_names
        )
        return pa.ListArray.from_arrays(offsets, entries)

    def sum_logs(
        self, texts: pa.Array, list_missing: bool = False
    ) -> dict[str, pa.Array]:
        """Return each text's ``tokens`` count and its ``log_0`` and ``log_1`` sums from the lookup tables.

        With ``list_missing``, also return the ``missing`` entries to look up in the ``rare`` table.
        """
        batches = []
        for keys, tokens, text_idx in map(_tokenize, batch_by_bytes(texts)):
            log_probs = np.log(self.probabilities(keys, np.roll(tokens, 1), tokens))
            sums = {
                f"log_{label}": np.bincount(text_idx, log_probs[:, label])
                for label in _CLASSES
            }
            missing = (
                {"missing": self._missing(keys, tokens, text_idx)}
                if list_missing
                else {}
            )
            batches.append(
                pa.record_batch({"tokens": np.bincount(text_idx), **sums, **missing})
            )
        combined = pa.concat_batches(batches)
        return dict(zip(combined.column_names, combined.columns))

    def scores(
        self, tokens: pa.Array, log_0: pa.Array, log_1: pa.Array
    ) -> dict[str, np.ndarray]:
        """Compute the toxicity probability and both per-token log-likelihoods from the per-text sums."""
        ordinary, toxic = (
            log_sum.to_numpy() / tokens.to_numpy() for log_sum in (log_0, log_1)
        )
        return dict(
            zip(
                _SCORE_COLUMNS,
                [
                    sigmoid(self.slope * (toxic - ordinary) + self.intercept),
                    toxic,
                    ordinary,
                ],
            )
        )


def _count_distinct_rows(**columns: np.ndarray) -> pa.Table:
    """Return the distinct rows, each with its occurrence count ``n``."""
    counts = (
        pa.table(columns)
        .group_by([*columns], use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "n"})


def _pack_trigram_counts(
    trigrams: list[dict[str, np.ndarray]], buckets: int
) -> pa.RecordBatch:
    """Pack trigram counts into one row of arrays per bucket and class. Trigrams are bucketed by their last bigram."""
    label, context, prev_word, word = (
        np.concatenate([chunk[name] for chunk in trigrams]) for name in trigrams[0]
    )
    group_key = (_hash_bigrams(prev_word, word) % buckets * 2 + label).astype(np.int32)
    counts = _count_distinct_rows(
        parcel=group_key, context=context, before=prev_word, word=word
    )
    # Sort so that equal words are adjacent, which improves compression.
    counts = counts.sort_by(
        [(name, "ascending") for name in ("parcel", "word", "before")]
    )
    starts, sizes = find_runs(counts["parcel"].to_numpy())
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
    bucket, label = np.divmod(counts["parcel"].to_numpy()[starts], 2)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, counts[name].to_numpy())
        for name in _PACKED_ARRAY_COLUMNS
    }
    return pa.record_batch({"bucket": bucket, "label": label, **arrays})


def _count_trigrams(buckets: int, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        for label in _CLASSES:
            for texts in batch_by_bytes(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                keys, tokens, _ = _tokenize(texts)
                prev_word = np.roll(keys[tokens], 1)
                labels = np.full(len(tokens), label, np.int8)
                # A bigram's contexts only need to be distinguished from each other, so 32 bits of the key suffice.
                context = np.where(
                    prev_word == keys[-1], 0, np.roll(prev_word, 1)
                ).astype(np.int32)
                buffer.append(
                    {
                        "label": labels,
                        "context": context,
                        "before": prev_word,
                        "word": keys[tokens],
                    }
                )
                if (
                    sum(len(chunk["word"]) for chunk in buffer)
                    >= _MAX_BUFFERED_TRIGRAMS
                ):
                    yield _pack_trigram_counts(buffer, buckets)
                    buffer = []
    if buffer:
        yield _pack_trigram_counts(buffer, buckets)


def _per_class_columns(prefix: str, expr_template: str) -> list[Column]:
    return [
        F.expr(expr_template.format(label=label)).alias(f"{prefix}_{label}")
        for label in _CLASSES
    ]


def _to_class_matrix(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack(
        [table[f"{prefix}_{label}"].to_numpy() for label in _CLASSES]
    ).astype(float)


def _flag_discriminative_expressions(ngrams: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Add an ``is_marked`` flag for discriminative n-grams, and return each class's total continuation count.

    An n-gram is flagged if the likelihood ratio of a toxic-skewed rate to an equal rate exceeds the number of
    n-grams with enough contexts to appear skewed by chance. This corrects for multiple comparisons.
    """
    *totals, num_candidates = ngrams.agg(
        *_per_class_columns("total", "coalesce(sum(contexts_{label}), 0)"),
        F.expr("count_if(contexts_0 + contexts_1 > 2)"),
    ).first()
    prior = (totals[1] + 1) / (sum(totals) + 2)
    toxic_contexts = F.col("contexts_1")
    all_contexts = F.col("contexts_0") + F.col("contexts_1")
    log_ratios = [
        toxic_contexts * math.log(rate)
        - all_contexts * math.log(1 - prior + rate * prior)
        for rate in _MARKED_RATES
    ]
    return ngrams.withColumn(
        "is_marked", F.greatest(*log_ratios) > math.log(num_candidates + 10)
    ), np.array(totals)


def _count_pairs(labelled_docs: DataFrame) -> DataFrame:
    """Count each bigram's occurrences and distinct contexts per class.

    There are nearly as many trigrams as tokens, so they are packed into arrays and shuffled only once.
    A bigram that occurs in no toxic text cannot be discriminative, so its ``before`` is set to null to save space.
    """
    buckets = get_shuffle_partitions(labelled_docs.sparkSession)
    schema = "bucket int, label int, context array<int>, before array<bigint>, word array<bigint>, n array<bigint>"
    return (
        map_batches(
            labelled_docs.select("text", "label"),
            partial(_count_trigrams, buckets),
            schema,
        )
        .repartitionById(buckets, "bucket")
        .select("bucket", "label", F.inline(F.arrays_zip(*_PACKED_ARRAY_COLUMNS)))
        .groupBy("bucket", "context", "before", "word")
        .agg(*_per_class_columns("count", "sum(if(label = {label}, n, 0))"))
        .groupBy("bucket", "before", "word")
        .agg(
            *_per_class_columns("count", "sum(count_{label})"),
            *_per_class_columns("contexts", "count_if(count_{label} > 0)"),
        )
        .withColumn("before", F.expr("if(count_1 > 0, before, null)"))
        .drop("bucket")
    )


def _estimate_model(
    bigram_counts: DataFrame, discount: float
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Estimate the full model: all words, all discriminative bigrams and the unknown-word probability per class."""

    def apply_discount(col_name: str) -> Column:
        return F.greatest(F.col(col_name) - discount, F.lit(0.0))

    def sum_discounted(col_name: str) -> Column:
        return F.coalesce(
            F.sum(col_name) - discount * F.count_if(F.col(col_name) > 0), F.lit(0.0)
        )

    word_counts = materialize(
        bigram_counts.groupBy("word").agg(
            *_per_class_columns("count", "sum(count_{label})"),
            *_per_class_columns("contexts", "count_if(count_{label} > 0)"),
            F.count("*").alias("shared_contexts"),
        )
    )
    totals = word_counts.select(
        F.col("word").alias("before"),
        *_per_class_columns("total", "greatest(count_{label}, 1)"),
    )
    bigrams = materialize(
        _flag_discriminative_expressions(bigram_counts)[0]
        .where("is_marked")
        .join(totals, "before")
        .withColumns(
            {
                f"pair_{c}": apply_discount(f"count_{c}") / F.col(f"total_{c}")
                for c in _CLASSES
            }
        )
    )
    bigram_words = bigrams.selectExpr(
        "explode(array(before, word)) as word", "true as is_paired"
    ).distinct()
    backoff_weights = bigrams.groupBy(F.col("before").alias("word")).agg(
        *[
            (1 - sum_discounted(f"count_{c}") / F.max(f"total_{c}")).alias(f"rest_{c}")
            for c in _CLASSES
        ]
    )

    words, class_contexts = _flag_discriminative_expressions(word_counts)
    class_contexts = class_contexts.clip(min=1).tolist()
    words = words.select(
        "*", *_per_class_columns("own", "if(is_marked, contexts_{label}, 0)")
    )
    words = words.withColumn("shared", F.expr("if(is_marked, 0, shared_contexts)"))
    vocab_size, total_contexts, pooled_sum, *class_sums = words.agg(
        F.count("*"),
        F.expr("greatest(sum(shared_contexts), 1)"),
        *map(sum_discounted, ["shared", "own_0", "own_1"]),
    ).first()
    floor_prob = (1 - pooled_sum / total_contexts) / (vocab_size + 1)
    pooled_prob = apply_discount("shared") / total_contexts + floor_prob
    class_backoff = [1 - class_sums[c] / class_contexts[c] for c in _CLASSES]
    words = words.join(
        bigram_words.join(backoff_weights, "word", "left"), "word", "left"
    ).select(
        "word",
        "is_marked",
        "is_paired",
        "shared_contexts",
        *[
            (
                apply_discount(f"own_{c}") / class_contexts[c]
                + class_backoff[c] * pooled_prob
            ).alias(f"probability_{c}")
            for c in _CLASSES
        ],
        *_per_class_columns("rest", "coalesce(rest_{label}, 1)"),
    )
    return (
        materialize(words),
        bigrams,
        [weight * floor_prob for weight in class_backoff],
    )


def _split_model(
    words: DataFrame,
    bigrams: DataFrame,
    unknown_probs: list[float],
    max_words: int,
    max_pairs: int,
) -> ToxicityModel:
    """Collect the top words and bigrams to the driver, and keep the others' log-likelihood terms in a DataFrame."""
    sort_order = (
        F.desc("is_marked"),
        F.desc("is_paired"),
        F.desc("shared_contexts"),
        "word",
    )
    top_words = materialize(words.orderBy(*sort_order).limit(max_words))
    top_bigrams = materialize(
        bigrams.join(top_words.select("word"), "word", "semi")
        .join(top_words.selectExpr("word as before"), "before", "semi")
        .orderBy(F.expr("-contexts_0 - contexts_1"), "before", "word")
        .limit(max_pairs)
        .select("before", "word", "pair_0", "pair_1")
    )
    word_table = top_words.toArrow().sort_by("word")
    bigram_table = top_bigrams.toArrow()
    bigram_keys = _hash_bigrams(
        bigram_table["before"].to_numpy(), bigram_table["word"].to_numpy()
    )
    model = ToxicityModel(
        word_table["word"].to_numpy(),
        np.vstack([_to_class_matrix(word_table, "probability"), unknown_probs]),
        np.vstack([_to_class_matrix(word_table, "rest"), np.ones(2)]),
        np.sort(bigram_keys),
        np.vstack(
            [
                _to_class_matrix(bigram_table, "pair")[np.argsort(bigram_keys)],
                np.zeros(2),
            ]
        ),
        has_rare_pairs=bigrams.count() > len(bigram_table),
        has_rare_marked_words=words.where("is_marked").count() > max_words,
    )
    if not model.has_rare_pairs and words.count() == len(word_table):
        return model

    # Tasks score rare words as unknown, so these terms correct for that. Every token also precedes another token,
    # so its backoff weight is folded into its own term.
    rare_words = words.join(top_words.select("word"), "word", "anti").select(
        F.lit(_ANY_WORD).cast("bigint").alias("before"),
        "word",
        *[
            F.log(
                F.col(f"rest_{c}") * F.col(f"probability_{c}") / unknown_probs[c]
            ).alias(f"log_{c}")
            for c in _CLASSES
        ],
    )
    rare_bigrams = (
        bigrams.join(top_bigrams.select("before", "word"), ["before", "word"], "anti")
        .join(words.selectExpr("word as before", "rest_0", "rest_1"), "before")
        .join(words.select("word", "probability_0", "probability_1"), "word")
        .select(
            "before",
            "word",
            *_per_class_columns(
                "log", "log1p(pair_{label} / rest_{label} / probability_{label})"
            ),
        )
    )
    return replace(model, rare=rare_words.unionByName(rare_bigrams))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int | None = None,
    max_words: int = 200_000,
    max_pairs: int = 200_000,
    discount: float = 0.75,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of every labelled document.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); rows with a null in either are ignored. The model keeps
    every word and discriminative bigram. Up to ``max_words`` words and ``max_pairs`` bigrams are broadcast and the
    rest are looked up with a join, so these limits trade memory for time and affect results only through rounding.
    Platt scaling, fitted on the same documents, converts the log-likelihood ratio to a probability.
    With no labels every score is 0.5, and with only one class all scores are equal.

    For a quick experiment, set ``max_documents_per_class`` to train on a sample drawn using ``seed``.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1.")
    if max_documents_per_class is None:
        labelled_docs = join_labels(docs, labels)
    else:
        labelled_docs = sample_labelled_documents(
            docs, labels, max_documents_per_class, seed
        )
    model = _split_model(
        *_estimate_model(materialize(_count_pairs(labelled_docs)), discount),
        max_words,
        max_pairs,
    )
    scored = score_toxicity(
        labelled_docs, model.for_gaps(), keep=["doc_id", "label", "weight"]
    )
    log_ratios = scored.withColumn(
        "gap", F.expr("toxic_log_likelihood - ordinary_log_likelihood")
    )
    slope, intercept = fit_platt_scaling(
        deduplicate_examples(log_ratios, ["gap"]), "gap"
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep: Sequence[str] = ("*",),
    likelihoods: bool = True,
) -> DataFrame:
    """Append ``score``, the probability that the full ``text`` is toxic, and both per-token log-likelihoods.

    A text that is null, empty or has no letters is scored on its boundary token alone. Rows are scored
    independently, so duplicate rows and null ids are preserved. Input columns that share a name with an output
    column are overwritten, and those not in ``keep`` are dropped.

    If the model has rare words or bigrams, the ``keep`` columns are materialized and shuffled once, so omit the text
    unless it is needed. With ``likelihoods=False`` only ``score`` is appended, and the shuffle is needed only if
    there are too many discriminative words and bigrams to broadcast.
    """
    if not likelihoods:
        return score_toxicity(docs, model.for_gaps(), keep).drop(*_SCORE_COLUMNS[1:])
    model_bc = docs.sparkSession.sparkContext.broadcast(replace(model, rare=None))
    keep_cols = docs.select(*keep).columns
    schema = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
    if model.rare is None:
        scored = with_arrow_columns(
            docs,
            ["text"],
            lambda text: model_bc.value.scores(**model_bc.value.sum_logs(text)),
            schema,
        )
        return scored.drop(*set(docs.columns).difference(keep_cols, _SCORE_COLUMNS))

    sums_schema = "tokens bigint, log_0 double, log_1 double, missing array<struct<before: bigint, word: bigint, n: bigint>>"
    df = docs.select("text", F.struct(*keep).alias("row"))
    df = with_arrow_columns(
        df,
        ["text"],
        lambda text: model_bc.value.sum_logs(text, list_missing=True),
        sums_schema,
    )
    df = materialize(df.drop("text").withColumn("id", F.monotonically_increasing_id()))
    rare_terms = df.select("id", F.inline("missing")).join(
        model.rare, ["before", "word"]
    )
    # Sum as decimals so that the result is independent of row order and identical texts get identical scores.
    rare_sums = rare_terms.groupBy("id").agg(
        *_per_class_columns(
            "added", "double(sum(cast(n * log_{label} as decimal(38, 18))))"
        )
    )
    totals = df.drop("missing").join(rare_sums, "id", "left")
    totals = totals.select(
        "row",
        "tokens",
        *_per_class_columns("log", "log_{label} + coalesce(added_{label}, 0)"),
    )
    scored = with_arrow_columns(
        totals,
        ["tokens", "log_0", "log_1"],
        lambda *sums: model_bc.value.scores(*sums),
        schema,
    )
    output_cols = {name: F.col("row")[name] for name in keep_cols} | {
        name: F.col(name) for name in _SCORE_COLUMNS
    }
    return scored.select(*[column.alias(name) for name, column in output_cols.items()])
