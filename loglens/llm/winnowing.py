"""Shuffle-free document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of `GRAM_BYTES` bytes, and the minimum of every
`WINDOW_GRAMS` consecutive hashes is selected along with its position. Two texts that share a
substring of at least `GRAM_BYTES + WINDOW_GRAMS - 1` bytes are therefore guaranteed to select the
same hash at the same offset within that substring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import pad_rows, rolling_hashes, sliding_minima
from loglens.llm.ragged import Ragged, map_blocks, ranges, run_starts, make_struct_array
from loglens.llm.tables import as_text, with_fields

GRAM_BYTES = 16
WINDOW_GRAMS = 25
HASH_TYPE = np.dtype(">u4")

_LOW_32_BITS_MASK = 0xFFFFFFFF
_GRAM_SENTINEL = np.iinfo(np.uint64).max
_WINNOW_BATCH_BYTES = 1 << 15


def winnow(texts: Ragged, gram: int, window: int) -> tuple[Ragged, Ragged]:
    """Return the selected hashes of each text and their byte positions, ordered by position."""
    window_bytes = gram + window - 1
    n_grams = np.where(texts.lengths > 0, np.maximum(texts.lengths - gram + 1, 1), 0)
    texts = pad_rows(texts, window_bytes)
    # Pack the inverted position into the low 32 bits so that ties go to the rightmost hash.
    keys = np.full(len(texts.values), _GRAM_SENTINEL)
    hashes = rolling_hashes(texts.values, gram)
    keys[: len(hashes)] = (hashes | _LOW_32_BITS_MASK) - np.arange(
        1, len(hashes) + 1, dtype=np.uint64
    )
    keys[ranges(texts.starts + n_grams, texts.lengths - n_grams)] = _GRAM_SENTINEL

    minima = sliding_minima(keys, window)
    ends = texts.offsets[1:][texts.lengths > 0]
    invalid_window_starts = ranges(
        ends - window_bytes + 1, np.full(len(ends), window_bytes - 1)
    )
    minima[invalid_window_starts[invalid_window_starts < len(minima)]] = _GRAM_SENTINEL
    selected_keys = minima[run_starts(minima)]
    selected_keys = selected_keys[selected_keys != _GRAM_SENTINEL]

    positions = (_LOW_32_BITS_MASK - 1 - (selected_keys & _LOW_32_BITS_MASK)).view(
        np.int64
    )
    offsets = np.searchsorted(positions, texts.offsets)
    positions = positions - np.repeat(texts.starts, np.diff(offsets))
    selected_hashes = (selected_keys >> 32).astype(HASH_TYPE)
    return Ragged(selected_hashes, offsets), Ragged(positions.astype(np.int32), offsets)


def compute_fingerprint(
    text: Column, gram: int = GRAM_BYTES, window: int = WINDOW_GRAMS
) -> Column:
    """Return a struct of `fingerprint` (32-bit hashes packed big-endian) and `positions`.

    A text shorter than a window is treated as one window, and a text shorter than an n-gram as
    one n-gram. Null or empty text yields an empty fingerprint.
    """

    def winnow_block(texts: pa.Array) -> pa.Array:
        hashes, positions = winnow(Ragged.of_bytes(texts), gram, window)
        return make_struct_array(
            fingerprint=hashes.to_binary(), positions=positions.to_lists()
        )

    @F.arrow_udf("fingerprint binary, positions array<int>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        return map_blocks(winnow_block, texts, _WINNOW_BATCH_BYTES)

    return winnow_texts(text)


def with_fingerprints(
    docs: DataFrame,
    text_column: str = "text",
    gram: int = GRAM_BYTES,
    window: int = WINDOW_GRAMS,
) -> DataFrame:
    """Add or overwrite `fingerprint` and `positions` on every row, including duplicates."""
    return with_fields(docs, compute_fingerprint(as_text(text_column), gram, window))


def _count_distinct_sorted(hashes: np.ndarray) -> int:
    hashes = np.sort(hashes)
    return len(hashes) - np.count_nonzero(hashes[1:] == hashes[:-1])


def _jaccard(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    lefts = Ragged.of_bytes(lefts)
    rights = Ragged.of_bytes(rights)
    similarities = np.ones(len(lefts))
    for i in range(len(lefts)):
        left = lefts[i].view(np.uint32)
        right = rights[i].view(np.uint32)
        if union_size := _count_distinct_sorted(np.concatenate([left, right])):
            similarities[i] = (
                _count_distinct_sorted(left)
                + _count_distinct_sorted(right)
                - union_size
            ) / union_size
    return pa.array(similarities)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty or null."""
    return F.arrow_udf(_jaccard, "double")(left, right)
