"""Per-document text statistics for quality filtering.

A word is a maximal run of characters other than ASCII whitespace, and lines end at `\\n`.
"""

import numpy as np
import pyarrow as pa

from loglens.llm.hashing import (
    Words,
    is_non_whitespace,
    mix64,
    rolling_hashes,
    span_hashes,
)
from loglens.llm.ragged import Ragged

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8


def _row_scoped_keys(hashes: Ragged) -> np.ndarray:
    """Salt each hash with its row index so that keys match only within the same row."""
    return hashes.values + np.repeat(
        mix64(np.arange(len(hashes), dtype=np.uint64)), hashes.lengths
    )


def _count_duplicates(hashes: Ragged) -> np.ndarray:
    """Count the duplicate hashes in each row, excluding first occurrences."""
    keys = _row_scoped_keys(hashes)
    order = np.argsort(keys)
    keys = keys[order]
    return np.bincount(
        hashes.owners()[order[1:][keys[1:] == keys[:-1]]], minlength=len(hashes)
    )


def _count_words_in_repeats(words: Ragged) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs at least twice in that text."""
    windows = words.windows(REPEAT_WINDOW_WORDS)
    hashes = rolling_hashes(words.values, REPEAT_WINDOW_WORDS)[windows.values]
    keys = _row_scoped_keys(Ragged(hashes, windows.offsets))
    order = np.argsort(keys)
    keys = keys[order]
    match_indices = np.flatnonzero(keys[1:] == keys[:-1])
    repeat_starts = windows.values[
        order[np.concatenate([match_indices, match_indices + 1])]
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return words.count(is_covered)


def _hash_nonblank_lines(texts: Ragged, words: Words) -> Ragged:
    """Hash the lines of each text that contain at least one word."""
    newlines = np.flatnonzero(texts.values == ord("\n"))
    starts = np.sort(np.concatenate([texts.starts, newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.offsets[1:]]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    return Ragged(
        span_hashes(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def _is_any(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def count_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text counts keyed by statistic name. All counts are 0 for null or empty text."""
    texts = Ragged.of_bytes(column)
    data = texts.values
    non_whitespace = is_non_whitespace(data)
    words = Words.of(texts, non_whitespace)
    line_hashes = _hash_nonblank_lines(texts, words)
    is_continuation_byte = data & 0xC0 == 0x80
    word_keys = _row_scoped_keys(words.hashes)
    return {
        "n_words": words.hashes.lengths,
        "word_chars": texts.lengths
        - texts.count(~non_whitespace | is_continuation_byte),
        "n_symbols": texts.count(_is_any(data, SYMBOLS)),
        "n_dup_lines": _count_duplicates(line_hashes),
        "n_repeat_words": _count_words_in_repeats(words.hashes),
        "n_lines": line_hashes.lengths,
        "n_stutters": words.hashes.count(word_keys[1:] == word_keys[:-1]),
        "n_capitals": texts.count(_is_between(data, "A", "Z")),
        "n_digits": texts.count(_is_between(data, "0", "9")),
        "n_exclamations": texts.count(data == ord("!")),
        "n_pauses": words.hashes.count(_is_any(data[words.ends - 1], b".,;:?")),
    }
