"""Word tokenization for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenBatch(NamedTuple):
    """The dictionary-encoded tokens (words or lines) of a batch of texts, in order.

    For each token, ``codes`` holds its index into ``distinct`` and ``owners`` holds the index of its text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> TokenBatch:
        """Build a batch from one list of strings per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[non_empty].astype(np.int64),
            pc.list_parent_indices(token_lists).to_numpy()[non_empty],
        )


def tokenize_words(texts: pa.Array) -> TokenBatch:
    return TokenBatch.of(pc.ascii_split_whitespace(texts))


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each run of characters other than letters and combining marks with a space."""
    # The pattern skips single spaces, which avoids most of the replacements.
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
