"""Count document tokens with an Arrow function that returns only the counts. No shuffle is required."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.arrays import flatten_bytes
from tieout.llm.batches import BATCH_BYTES, with_arrow_columns
from tieout.llm.tokenizer import load_encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens``, matching the tokenizer library's count for the full ``text``.

    Batches are sized by ``batch_bytes`` regardless of text length: a longer text is split at boundaries that no
    token crosses, and its counts are summed. No special tokens are added; special-token strings inside a text
    follow the library's default handling.

    A null or empty text has 0 bytes and 0 tokens. Rows are counted independently, so duplicate rows and null
    ids are preserved. Existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        load_encoder(tokenizer_path, batch_bytes)
    )

    def compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "n_bytes": np.diff(flatten_bytes(texts)[1]),
            "n_tokens": encoder.value.count(texts),
        }

    return with_arrow_columns(
        docs, ["text"], compute_counts, "n_bytes bigint, n_tokens bigint"
    )
