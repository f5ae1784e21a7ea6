"""Vectorised 64-bit hashes of words, word sequences and byte windows."""

from dataclasses import dataclass

import numpy as np

from loglens.llm.ragged import Ragged, lengths_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of `width` values, finalised with `mix64`.

    The windows grow by doubling, so the number of passes is logarithmic in `width`.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = terms = values.astype(np.uint64) + 1
    current_width = 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * pow(GOLDEN_GAMMA, current_width, 1 << 64)
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + terms[current_width:]
            current_width = current_width + 1
    return mix64(hashes)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of a byte array in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x20 and 0x09 to 0x0D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word's byte span in the batch, and word hashes grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray) -> "Words":
        """Tokenise texts into words: maximal runs of `word_mask` bytes within a single text."""
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        hashes = span_hashes(texts.values, starts, ends)
        return cls(starts, ends, Ragged(hashes, np.searchsorted(starts, texts.offsets)))


def pad_rows(rows: Ragged, width: int, fill_value: int = 0) -> Ragged:
    """Right-pad non-empty rows shorter than `width` so that they hold exactly one window."""
    lengths = rows.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if not pad_lengths.any():
        return rows
    offsets = lengths_to_offsets(lengths + pad_lengths)
    is_original = np.ones(offsets[-1], bool)
    is_original[ranges(offsets[1:] - pad_lengths, pad_lengths)] = False
    values = np.full(offsets[-1], fill_value, rows.values.dtype)
    values[is_original] = rows.values
    return Ragged(values, offsets)


def ngram_hashes(rows: Ragged, width: int) -> Ragged:
    """Return the hashes of each row's n-grams of length `width`, in order."""
    windows = rows.windows(width)
    return Ragged(rolling_hashes(rows.values, width)[windows.values], windows.offsets)
